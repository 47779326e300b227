"""Readers for a directory containing one `<name>.parquet` file or directory per input table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rinkline.sources.schemas import OFFICIAL_COLUMNS, SCHEMAS, UNKNOWN


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast loosely typed input, such as a database or CSV export, to a declared schema.

    Values that cannot be cast become null. Older exports have no columns for the officials, so those
    default to 'Unknown'; any other missing column raises ValueError.
    """
    input_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name
        for name in schema.names
        if name not in input_columns and name not in OFFICIAL_COLUMNS
    ]
    if missing_columns:
        raise ValueError(f"The input lacks these columns: {', '.join(missing_columns)}")
    return df.selectExpr(
        *(
            (
                f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
                if field.name in input_columns
                else f"'{UNKNOWN}' AS {field.name}"
            )
            for field in schema
        )
    )


@dataclass(frozen=True)
class Tables:
    """Batch and streaming readers for the input tables in a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read_checked(self, name: str) -> DataFrame:
        """Infer a table's schema eagerly, failing fast on unreadable files, and cast it to the declared schema."""
        return conform_to_schema(
            self.spark.read.parquet(f"{self.folder}/{name}.parquet"), SCHEMAS[name]
        )

    def stream(self, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """Read a table as a stream, picking up new files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        # By default Spark skips files more than a week older than the latest one, which would drop late data.
        reader = reader.option("maxFileAge", "36500d")
        # Using a glob lets the path match either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
