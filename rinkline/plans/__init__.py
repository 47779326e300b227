"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output also take an `output_dir`, which defaults to a temporary directory that exists for the
lifetime of the application. `sql/` has DuckDB reference implementations of most queries, for independent validation.
"""

from pyspark.sql import SparkSession

from rinkline.sources.storage import create_scratch_folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new temporary directory."""
    return output_dir or create_scratch_folder(spark, "output")
