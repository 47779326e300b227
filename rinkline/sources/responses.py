"""Readers for saved HTTP responses, stored as delimited JSON records or as one file per response.

Each record is a JSON object with the fetch metadata first, keyed by the table's column names, and the raw response
last, in the `body` field. That field is omitted if the fetch returned no response:

    {"doc_id": 7, "game_id": "71", "doc_kind": "landing", "fetched_at": "2026-01-05T03:00:00Z", "body": {"venue": ...}}

A truncated response or an error page therefore makes its record invalid JSON. Spark's JSON source would lose the fetch
metadata in that case, and it accepts a body with trailing garbage after its last bracket. Records are instead read as
text and split at `body`, so that the metadata and the body are each parsed with their own schema.

A raw response may also be stored in its own file, with the fetch metadata in a Hive-style partition path:

    game_id=71/doc_kind=landing/fetched_at=2026-01-05T03%3A00%3A00Z.json
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rinkline.sources.schemas import SCHEMAS

# Record delimiters: a newline as in JSON Lines or, for multiline bodies, a newline plus an ASCII record separator.
LINES, RECORDS = "\n", "\n\x1e"
# Sentinel separator: each file contains a single raw response.
WHOLE_FILE_SEPARATOR = ""


def read_responses(
    spark: SparkSession, input_dir: str, table: str, separator: str = LINES
) -> DataFrame:
    """Read the responses under `input_dir` using the schema of the document `table`, plus a source `file` column.

    Large record files are split across tasks. If a record's metadata cannot be parsed, its metadata columns are
    null and the entire record becomes the `body`.
    """
    if separator == WHOLE_FILE_SEPARATOR:
        return read_response_files(spark, input_dir, table)
    metadata_schema = StructType(
        [column for column in SCHEMAS[table] if column.name != "body"]
    )
    records_df = spark.read.text(input_dir, lineSep=separator, recursiveFileLookup=True)
    record = F.btrim("value", F.lit(" \t\r\n\x1e"))
    records_df = records_df.select(
        record.alias("record"), _source_file_path().alias("file")
    ).filter("record <> ''")
    split_df = records_df.withColumn("halves", F.split("record", r',\s*"body"\s*:', 2))
    raw_metadata = F.get("halves", 0)
    raw_body = F.get("halves", 1)
    metadata = F.from_json(
        F.when(raw_body.isNull(), raw_metadata).otherwise(
            F.concat(raw_metadata, F.lit("}"))
        ),
        metadata_schema,
    )
    body = F.when(
        raw_body.endswith("}"), F.left(raw_body, F.length(raw_body) - 1)
    ).otherwise(raw_body)
    df = split_df.withColumn("fetch", metadata)
    df = df.select(
        "fetch.*", F.nvl2("fetch.doc_id", body, "record").alias("body"), "file"
    )
    return df.select(*SCHEMAS[table].names, "file")


def read_response_files(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read each non-empty file under `input_dir`, compressed or not, as a row of the document `table` with its `file`.

    Each column is parsed from the last directory or `.json` file named `<column>=<value>`, and is null if the cast
    fails. Timestamps without an offset are UTC. If absent from the path, `fetched_at` defaults to the file's
    modification time, `http_status` to 200, and `doc_id` to a hash of the other columns and the file name. All other
    columns default to null.
    """
    files_df = spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True)

    def extract_from_path(name: str, default: Column | None = None) -> Column:
        raw_value = F.regexp_extract(
            _source_file_path(), rf".*/{name}=([^/]*?)(?:/|\.json[^/]*$)", 1
        )
        value = _percent_decode(raw_value)
        if name == "fetched_at":
            value = F.regexp_replace(
                F.regexp_replace(value, r"^[\d-]+$", "$0T00:00:00"),
                r"[T ][\d:.]+$",
                "$0Z",
            )
        return F.when(
            raw_value != "", value.try_cast(SCHEMAS[table][name].dataType)
        ).otherwise(default)

    defaults = {
        "fetched_at": F.col("_metadata.file_modification_time"),
        "http_status": F.lit(200),
    }
    metadata_names = (
        name for name in SCHEMAS[table].names if name not in ("doc_id", "body")
    )
    columns = {
        name: extract_from_path(name, defaults.get(name)) for name in metadata_names
    } | {"body": F.col("value")}
    default_doc_id = F.shiftrightunsigned(
        F.xxhash64(*columns.values(), "_metadata.file_name"), 1
    )
    columns |= {
        "doc_id": extract_from_path("doc_id", default_doc_id),
        "file": _source_file_path(),
    }
    return files_df.select(
        *(columns[name].alias(name) for name in (*SCHEMAS[table].names, "file"))
    )


def _source_file_path() -> Column:
    return _percent_decode(F.col("_metadata.file_path"))


def _percent_decode(text: Column) -> Column:
    """Percent-decode a path, preserving plus signs, which form decoding would turn into spaces."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
