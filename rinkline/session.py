"""Default Spark session configuration and accessors for rinkline-specific settings."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.rinkline.maxGroupRows"
LOADED_GAMES_KEY = "spark.rinkline.loadedGames"
PAIR_FEATURES_KEY = "spark.rinkline.pairFeatures"
LOADED_DOCUMENTS_KEY = "spark.rinkline.loadedDocuments"
MAX_BROADCAST_BYTES_KEY = "spark.rinkline.maxBroadcastBytes"
TABLE_PARTS_KEY = "spark.rinkline.tableParts"
STREAM_VERSIONS_KEY = "spark.rinkline.streamVersions"
CLIMATE_END_YEAR_KEY = "spark.rinkline.climateEndYear"

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffled rows are small but expensive to process, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The feature jobs compile several hundred classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep state without a watermark, so the state store must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("rinkline").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_climate_end_year(spark: SparkSession) -> int:
    """Return the last year of the climate normals. Uses a setting, not the current year, for reproducible reruns."""
    return int(spark.conf.get(CLIMATE_END_YEAR_KEY, "2026"))


def get_loaded_games_path(spark: SparkSession) -> str | None:
    """Return the path of the cleaned games table that jobs should read, if configured."""
    return spark.conf.get(LOADED_GAMES_KEY, None)


def get_loaded_documents_path(spark: SparkSession) -> str | None:
    """Return the directory of parsed document tables that batch jobs should read, if configured."""
    return spark.conf.get(LOADED_DOCUMENTS_KEY, None)


def get_pair_features_path(spark: SparkSession) -> str | None:
    """Return the path of the pair features table used to train forecast models, if configured."""
    return spark.conf.get(PAIR_FEATURES_KEY, None)


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk size at which the teams or aliases table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(16 << 20)))


def get_table_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions for a new keyed table."""
    return int(
        spark.conf.get(TABLE_PARTS_KEY, spark.conf.get("spark.sql.shuffle.partitions"))
    )


def get_retained_stream_versions(spark: SparkSession) -> int:
    """Return the number of table versions that a streaming job retains."""
    return int(spark.conf.get(STREAM_VERSIONS_KEY, "100"))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per team, pair or league that a single task may sort."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "100000"))


def get_block_rows(spark: SparkSession) -> int:
    """Return the number of rows per block when splitting an oversized group."""
    return max(get_max_group_rows(spark) // 5, 1)


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return a partition count for CPU-heavy steps, which adaptive execution would size by bytes alone."""
    return max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to keep executors busy while a job is being planned or finishing."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
