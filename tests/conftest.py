import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from rinkline.dataset import Dataset
from rinkline.session import build_session
from tests.made_up import make_edge_case_tables, team, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        # Retry a failed task once, as a cluster would.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            # Results must not depend on the session time zone, so the tests use an unusual one.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample tables sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows(samples) -> dict[str, list[dict]]:
    """Return the rows of the smallest sample dataset plus the edge-case league, keyed by table name."""
    return {
        name: pq.read_table(samples / "sf0.001" / f"{name}.parquet").to_pylist() + rows
        for name, rows in make_edge_case_tables().items()
    }


@pytest.fixture(scope="session")
def awkward(awkward_rows, tmp_path_factory) -> str:
    """Write `awkward_rows` to an input directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture
def dataset(spark, tmp_path_factory) -> Callable[..., Dataset]:
    """Return a factory that builds a Dataset from the given rows. Teams default to A, B, C and D."""

    def make_dataset(**tables: list[dict]) -> Dataset:
        tables.setdefault(
            "teams", [team(code, lon=10.0 * i) for i, code in enumerate("ABCD")]
        )
        return Dataset(spark, write_tables(tmp_path_factory.mktemp("input"), **tables))

    return make_dataset


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def selected(request) -> Callable[[Callable], list[str]]:
    """Return a function that lists the `name` values selected for a parametrized test in this session."""
    return lambda test: [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test
    ]
