"""Exactly-once delivery of micro-batches into keyed tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rinkline.session import get_retained_stream_versions
from rinkline.sources.keyed_table import KeyedTable


def start(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass new and updated rows to `write` every `interval` (e.g. '1 minute'), or until caught up if it is unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(write).trigger(**trigger).start()


def start_upsert_stream(
    table: KeyedTable,
    stream: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    compute_changes: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert `compute_changes(prepare(batch_df))` for every micro-batch. The prepared rows are computed only once.

    Batch n becomes version n of the table, which makes writes idempotent: after a restart, a batch that was written
    but not yet committed to the checkpoint is not applied twice. Old versions expire as new ones are written.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        next_version = table.next_version()
        if batch_id == next_version:
            batch_df = prepare(batch_df).persist()
            table.upsert(compute_changes(batch_df))
            batch_df.unpersist()
            table.expire(get_retained_stream_versions(table.spark))
        elif batch_id == next_version - 1:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"Batch {batch_id} does not follow version {next_version - 1} of {table.folder}."
            )

    return start(stream, upsert_batch, f"{table.folder}/_checkpoint", interval)
