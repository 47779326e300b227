"""Load saved responses into typed tables and quarantine invalid records."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkline.session import run_concurrently
from rinkline.sources.documents import DOCUMENT_VALIDATORS
from rinkline.sources.responses import LINES, read_responses
from rinkline.sources.schemas import SCHEMAS
from rinkline.sources.storage import stage, write_table

log = logging.getLogger(__name__)


def load_responses(
    spark: SparkSession, folders: Mapping[str, str], output: str, separator: str = LINES
) -> DataFrame:
    """Load the response files in `folders`, keyed by table name, and return a status row for each record written.

    Valid documents are written to `<output>/<table>` with the fields that jobs use; see
    `spark.rinkline.loadedDocuments`. Invalid ones go to `quarantine/<table>` with their `verdict`, raw `body` and
    `file`. Records with a null fetch metadata column are quarantined as 'bad_record'. Both tables are overwritten,
    so reruns are idempotent.
    """
    if not folders or folders.keys() - DOCUMENT_VALIDATORS.keys():
        raise ValueError(
            f"Name a folder for one or more of {', '.join(DOCUMENT_VALIDATORS)}."
        )

    def load_table(table: str, folder: str) -> DataFrame:
        metadata_columns = [name for name in SCHEMAS[table].names if name != "body"]
        verdict = F.expr(
            f"if({' OR '.join(f'{name} IS NULL' for name in metadata_columns)}, 'bad_record', verdict)"
        )
        validated = DOCUMENT_VALIDATORS[table](
            read_responses(spark, folder, table, separator)
        ).withColumn("verdict", verdict)
        validated = stage(
            validated.withColumn("body", F.expr("if(verdict = 'ok', NULL, body)")),
            "responses",
        )
        accepted = write_table(
            validated.filter("verdict = 'ok'").drop("verdict", "body", "file"),
            output,
            table,
        )
        rejected = validated.filter("verdict <> 'ok'").select(
            *metadata_columns, "verdict", "body", "file"
        )
        quarantined = write_table(rejected, output, f"quarantine/{table}")
        for reason, count in sorted(quarantined.groupBy("verdict").count().collect()):
            log.warning("Quarantined %d responses of %s: %s.", count, table, reason)
        common_columns = (f"'{table}' AS source_table", "doc_id", "fetched_at")
        accepted_status = accepted.selectExpr(
            *common_columns, "'ok' AS verdict", "items"
        )
        return accepted_status.union(
            quarantined.selectExpr(*common_columns, "verdict", "NULL")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(load_table, *item) for item in folders.items())
        ),
    )
