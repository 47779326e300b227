"""Storage helpers for output tables and intermediate results on the session's configured file system."""

import tempfile
import uuid
from collections.abc import Iterable, Mapping
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark's default limit on the number of buckets per table.
MAX_TABLE_BUCKETS = 100_000
# Parquet options that limit row group size for rows with large arrays, since readers decode a whole group at a time.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}

# Directories and files created by this process. The library never deletes anything else.
_made_here: set[str] = set()


def _get_file_system(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_checkpoint_root(spark: SparkSession) -> str:
    """The session's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="rinkline-"))
    return sc.getCheckpointDir()


def create_unique_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory under `parent` and return its path."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_file_system(spark, path)
    fs.mkdirs(hadoop_path)
    _made_here.add(path)
    return path


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    path = create_unique_folder(spark, get_checkpoint_root(spark), label)
    fs, hadoop_path = _get_file_system(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def release(spark: SparkSession, path: str) -> bool:
    """Delete `path` only if this process created it or one of its ancestors. Return whether it was deleted."""
    segments = path.split("/")
    owned_depths = (
        depth
        for depth in range(1, len(segments) + 1)
        if "/".join(segments[:depth]) in _made_here
    )
    if not any(".." not in segments[depth:] for depth in owned_depths):
        return False
    fs, hadoop_path = _get_file_system(spark, path)
    fs.delete(hadoop_path, True)
    _made_here.discard(path)
    return True


def stage(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize `rows` to shared storage, where they survive executor loss, and read them back."""
    path = f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_bucketed(
    rows: DataFrame,
    label: str,
    key: str,
    buckets: int,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like `stage`, but bucket by `key` so that subsequent joins on it shuffle only the other side."""
    spark = rows.sparkSession
    table_name = f"staged_{uuid.uuid4().hex}"
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.bucketBy(buckets, key).saveAsTable(
        table_name, "parquet", path=path, **(options or {})
    )
    bucketed_df = spark.table(table_name)
    # The DataFrame has already resolved its files and bucket spec, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def write_table(
    rows: DataFrame, output_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write the table `name` under `output_dir` in overwrite mode and read it back."""
    path = f"{output_dir}/{name}"
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to signal that an operation has completed."""
    fs, hadoop_path = _get_file_system(spark, path)
    fs.create(hadoop_path, True).close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Raises FileExistsError if `path` already exists."""
    fs, hadoop_path = _get_file_system(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as file:
        file.write(bytearray(text.encode()))
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
    _made_here.add(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_file_system(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_file_system(spark, path)
    return fs.exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_file_system(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], columns: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model weights. Uses Arrow so reads need no Python worker."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
