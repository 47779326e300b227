"""Format conversations as training text with a loss mask, treating the chat template as a black box.

The template is applied to successively longer prefixes of a conversation. The text each rendering appends to the
previous one is the new turn's span; if it does not start with the previous one, the template has rewritten earlier
output. Rendering the new turn with two different placeholders locates its text within the span.

This is quadratic in the number of turns, so long conversations are split into chunks (the `piece` column) that are
rendered independently, each preceded by a few context turns. Offsets are zero-based code point positions within a
chunk, and end offsets are exclusive.
"""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkline.llm import chat_template
from rinkline.llm.batches import BATCH_BYTES, limit_arrow_batch_size, sanitize_text
from rinkline.operators.sequence import with_row_numbers
from rinkline.operators.skew import lookup
from rinkline.session import get_compute_partition_count
from rinkline.sources.storage import stage

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

CHUNK_SCHEMA = """conv_id long, piece long, text string,
    spans array<struct<role: string, start: long, end: long, text_start: long, text_end: long>>,
    loss array<struct<start: long, end: long>>, rewritten_at array<long>"""
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

_TURN_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "text")
_PLACEHOLDERS = ("0", "1")
_ROW_BYTES = 1024


def format_chats(
    turns: DataFrame,
    template: Template = chat_template.render,
    trained_roles: Collection[str] = ("assistant",),
    train_on_closing: bool = False,
    piece_turns: int = 64,
    context_turns: int = 2,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`, returning one row per conversation and chunk (`piece`).

    Concatenating `text` in chunk order gives the full conversation. A conversation of up to `piece_turns` turns is a
    single chunk with `is_whole` set. `spans` holds the offsets of each turn and its text. `loss` holds the text spans
    of `trained_roles`, including the closing delimiter if `train_on_closing` is set. `rewritten_at` holds the
    zero-based indices of the chunk's turns that changed earlier output. The changed turns have null offsets and are
    excluded from the loss, as is any text the template moves or drops. A template that depends on more than
    `context_turns` previous turns cannot be rendered in chunks, and raises an error if a conversation needs splitting.

    Turns are ordered by `turn` (nulls last), then role and text. Duplicate rows count as separate turns. A null role or
    text is treated as empty, and texts are never split or truncated. Rows with a null `conv_id` are dropped. Empty
    input gives empty output, and other columns are ignored.
    """
    if not 0 < context_turns <= piece_turns:
        raise ValueError(
            "A piece needs at least one turn of context, and at least as many turns of its own."
        )
    limit_arrow_batch_size(turns.sparkSession)
    clean_turns = turns.where("conv_id IS NOT NULL").select(
        *(
            F.col("conv_id").cast("long"),
            F.isnull("turn").alias("is_unnumbered"),
            "turn",
        ),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )

    def render_chunks(df: DataFrame, is_whole: bool) -> DataFrame:
        def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for key, chunk_rows in groupby(rows, itemgetter(0, 1)):
                context, chunk_turns = [], []
                for *_, role, text, is_context in chunk_rows:
                    (context if is_context else chunk_turns).append((role, text))
                text, spans, rewritten_at = locate_turn_spans(
                    template, chunk_turns, context
                )
                if not is_whole:
                    _validate_context_turns(
                        template, context + chunk_turns, context_turns
                    )
                end_field = "end" if train_on_closing else "text_end"
                loss_spans = (
                    span
                    for span in spans
                    if span["role"] in trained_roles and "text_start" in span
                )
                yield *key, text, spans, [
                    (span["text_start"], span[end_field]) for span in loss_spans
                ], rewritten_at

        df = df.repartition(
            get_compute_partition_count(turns.sparkSession), "conv_id", "piece"
        )
        df = df.sortWithinPartitions(
            "conv_id", "piece", F.desc("is_context"), *_TURN_SORT_COLUMNS
        )
        df = df.select("conv_id", "piece", "role", "text", "is_context")
        return _map_partitions(df, render_partition, CHUNK_SCHEMA).withColumn(
            "is_whole", F.lit(is_whole)
        )

    long_convs = stage(
        clean_turns.groupBy("conv_id").count().where(F.col("count") > piece_turns),
        "long-conversations",
    )
    single_chunk_columns = {"piece": F.lit(0), "is_context": F.lit(False)}
    if long_convs.isEmpty():
        return render_chunks(clean_turns.withColumns(single_chunk_columns), True)
    first_chunk, last_chunk = (
        f"(least(position + {offset}, count) - 1) DIV {piece_turns}"
        for offset in (0, context_turns)
    )
    chunked = with_row_numbers(
        lookup(clean_turns, long_convs, ["conv_id"], "inner"),
        _TURN_SORT_COLUMNS,
        ["conv_id"],
    )
    chunked = chunked.selectExpr(
        "*", f"explode(sequence({first_chunk}, {last_chunk})) AS piece"
    )
    unchunked = render_chunks(
        lookup(clean_turns, long_convs, ["conv_id"], "left_anti").withColumns(
            single_chunk_columns
        ),
        True,
    )
    return unchunked.union(
        render_chunks(
            chunked.withColumn("is_context", F.expr(f"piece > {first_chunk}")), False
        )
    )


def locate_turn_spans(
    template: Template, turns: Sequence[Turn], context: Sequence[Turn] = ()
) -> tuple[str, list[dict], list[int]]:
    """Render `turns` after `context`; return the added text, its turn spans and the indices of turns that rewrote output."""
    history, spans, rewritten_at = list(context), [], []
    previous = template(history) if history else ""
    context_length = len(previous)
    for index, (role, text) in enumerate(turns):
        current = template([*history, (role, text)])
        common_length = _common_prefix_length(previous, current)
        if common_length < context_length:
            raise ValueError(
                "The template rewrites turns of an earlier piece; raise piece_turns."
            )
        if common_length < len(previous):
            rewritten_at.append(index)
            spans = [
                (
                    span
                    if span.get("end", 0) <= common_length - context_length
                    else {"role": span["role"]}
                )
                for span in spans
            ]
        offsets = {"start": common_length, "end": len(current)}

        probe_a, probe_b = (
            template([*history, (role, placeholder)]) for placeholder in _PLACEHOLDERS
        )
        text_start = _common_prefix_length(probe_a, probe_b)
        prefix = probe_a[:text_start]
        suffix = probe_a[text_start + 1 :]
        affixes_match = current.startswith(prefix) and current.endswith(
            suffix, text_start
        )
        if affixes_match and probe_b == prefix + _PLACEHOLDERS[1] + suffix:
            offsets |= {
                "text_start": text_start,
                "text_end": len(current) - len(suffix),
            }
        spans.append(
            {"role": role}
            | {name: offset - context_length for name, offset in offsets.items()}
        )
        history.append((role, text))
        previous = current
    return previous[context_length:], spans, rewritten_at


def compute_digests(formatted: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's text and loss mask. Assumes the default template.

    `turns_sha256` hashes the role, a newline, the text and a newline for each parsed turn. `loss_sha256` hashes the
    unescaped text under the loss mask. Hashing is sequential, so all chunks of a conversation are streamed in order
    through a single task. Single-chunk conversations are not shuffled.
    """

    def digest_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, chunks in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            total_chars = 0
            for _, text, loss_spans in chunks:
                for role, content in chat_template.parse(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                loss_text = "".join(
                    chat_template.unescape(text[span["start"] : span["end"]])
                    for span in loss_spans
                )
                loss_hash.update(loss_text.encode())
                loss_chars = loss_chars + len(loss_text)
                total_chars = total_chars + len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars

    chunked = (
        formatted.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    unchunked, chunked = (
        df.select("conv_id", "text", "loss")
        for df in (formatted.where("is_whole"), chunked)
    )
    return _map_partitions(unchunked, digest_partition, DIGEST_SCHEMA).union(
        _map_partitions(chunked, digest_partition, DIGEST_SCHEMA)
    )


def _common_prefix_length(first: str, second: str) -> int:
    """Return the length of the common prefix of two strings, using binary search."""
    low, high = 0, min(len(first), len(second))
    if first[:high] == second[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (
            (middle, high) if first[low:middle] == second[low:middle] else (low, middle)
        )
    return low


def _validate_context_turns(
    template: Template, turns: list[Turn], context_turns: int
) -> None:
    """Check that the last turn renders the same with `context_turns` previous turns as with all of them."""
    recent_turns = turns[-context_turns - 1 :]
    if template(turns).removeprefix(template(turns[:-1])) != template(
        recent_turns
    ).removeprefix(template(recent_turns[:-1])):
        raise ValueError(
            "The template looks further back than context_turns; raise that or piece_turns."
        )


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func` in size-bounded batches. Output rows must have their longest string third."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        ):
            buffer.append(row)
            if (
                buffered_bytes := buffered_bytes + _ROW_BYTES + len(row[2])
            ) >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer, strict=True)), arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer, strict=True)), arrow_schema)

    return df.mapInArrow(map_batches, schema)
