"""Helpers for running reference SQL in DuckDB and comparing tables regardless of row order."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rinkline.plans.catalog import QUERIES
from rinkline.plans.sql import load_query_sql
from rinkline.sources.schemas import SCHEMAS


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `input_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(query_name: str, input_dir: str) -> pd.DataFrame:
    """Return the result of the reference SQL for `query_name`."""
    return to_pandas(run_sql(load_query_sql(query_name), input_dir))


def run_queries_concurrently(
    spark: SparkSession, query_names: Iterable[str], input_dir: str
) -> dict[str, Future]:
    """Run queries in a thread pool. On tiny inputs they spend most of their time planning, not executing."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, input_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame that has not been executed yet."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    """Count the hash-partitioning shuffles in the physical plan."""
    return get_physical_plan(df).count("Exchange hashpartitioning")


def to_pandas(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert Spark or Arrow data to pandas with timezone-naive UTC timestamps. Pandas input is returned as is."""
    if isinstance(data, pd.DataFrame):
        return data
    table = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(
        pa.schema(zip(table.column_names, dtypes, strict=True))
    ).to_pandas()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match, ignoring row order. Floating-point values may differ by `tolerance`."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    sort_columns = sorted(
        expected.columns, key=lambda name: expected[name].dtype.kind == "f"
    )
    sorted_dfs = (
        df.sort_values(sort_columns, ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        *sorted_dfs, check_dtype=False, rtol=tolerance, atol=tolerance
    )
