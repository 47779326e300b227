"""Incremental token counts that are updated after edits without re-encoding entire documents.

Each document has a segment tree. A leaf is a short run of complete pre-tokens, and each node stores the character and
token counts of its subtree. Leaves end only at stable boundaries (`Vocabulary.firm_boundary`), which depend only on
the two adjacent characters, so an edit can affect only the leaves it overlaps or is adjacent to. Those leaves are
re-encoded and their ancestors' sums are updated.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import add, itemgetter

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkline.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    select_text_columns,
    sanitize_text,
)
from rinkline.llm.patterns import PinnedPattern
from rinkline.llm.selecting import split_by_bloom_filter
from rinkline.llm.vocabulary import Vocabulary, bpe_encode_word
from rinkline.operators.skew import salted_lookup
from rinkline.session import get_compute_partition_count
from rinkline.sources.storage import stage

TREE_SCHEMA = "doc_id long, text string, char_sums array<int>, token_sums array<int>, n_tokens long, encoded_chars long"
EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"
# tiktoken's regex engine can overflow its stack on a single pre-token much longer than this.
LONG_LEAF_THRESHOLD = 10_000
TREES_PER_BATCH = 10_000

Leaf = tuple[int, int]


@dataclass
class SegmentTree:
    """A segment tree of character and token counts. Node 1 is the root, and node n has children 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[Leaf]) -> "SegmentTree":
        """Build a tree from (character count, token count) leaves, padded with empty leaves to a power of two."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        return cls(
            *map(
                _with_ancestors,
                zip(*leaves, *[(0, 0)] * (capacity - len(leaves)), strict=True),
            )
        )

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing `offset`, or of the nearest leaf."""
        offset = min(max(offset, 0), self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, first_leaf: int, last_leaf: int, leaves: list[Leaf]) -> None:
        """Replace `first_leaf` through `last_leaf` with `leaves`, rebuilding the tree only if they do not fit."""
        free_slots = last_leaf + 1 - first_leaf - len(leaves)
        if free_slots < 0:
            nodes = list(zip(self.chars, self.tokens, strict=True))
            rebuilt = self.over(
                [
                    leaf
                    for leaf in nodes[len(nodes) // 2 : first_leaf]
                    + leaves
                    + nodes[last_leaf + 1 :]
                    if leaf[0]
                ]
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for node, (chars, tokens) in enumerate(
            leaves + [(0, 0)] * free_slots, first_leaf
        ):
            char_delta = chars - self.chars[node]
            token_delta = tokens - self.tokens[node]
            for level in range(node.bit_length()):
                self.chars[node >> level] += char_delta
                self.tokens[node >> level] += token_delta


def build_trees(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    leaf_chars: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Count each row's tokens and build the segment tree that `apply_edits` needs. The result can be persisted.

    Returns `doc_id`, `text`, the tree as `char_sums` and `token_sums`, `n_tokens`, and `encoded_chars` (the number of
    characters encoded). Each leaf has `leaf_chars` characters or slightly more. Null text is treated as empty and has
    no tokens. Text is never truncated, duplicate rows and rows with a null ID are kept, and empty input produces empty
    output.
    """
    vocabulary_bc = docs_df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    return select_text_columns(docs_df, id_column, text_column).mapInArrow(
        partial(_build_tree_batches, vocabulary_bc, leaf_chars), TREE_SCHEMA
    )


def apply_edits(
    trees_df: DataFrame,
    vocabulary: Vocabulary,
    edits: Column | str = "edits",
    *,
    leaf_chars: int = 64,
) -> DataFrame:
    """Apply `edits` to the output of `build_trees`, keeping the previous token count as `n_tokens_before`.

    `edits` is an array of (start, length, replacement). Each edit replaces `length` characters from `start`, a
    zero-based offset into the text after all preceding edits. Ranges are clamped to the text. A null length or
    replacement is treated as empty. Null edits and edits with a null start are skipped.
    """
    limit_arrow_batch_size(trees_df.sparkSession)
    vocabulary_bc = trees_df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    edits = (
        (F.col(edits) if isinstance(edits, str) else edits)
        .cast(EDITS_SCHEMA)
        .alias("edits")
    )
    input_df = trees_df.select(
        "doc_id", "text", "char_sums", "token_sums", "n_tokens", edits
    )
    return input_df.mapInArrow(
        partial(_apply_edits_to_batches, vocabulary_bc, leaf_chars),
        f"{TREE_SCHEMA}, n_tokens_before long",
    )


def apply_edit_log(
    trees_df: DataFrame,
    log_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    leaf_chars: int = 64,
) -> DataFrame:
    """Like `apply_edits`, but replay an edit log (`doc_id`, `step`, `start`, `length`, `replacement`) in `step` order.

    Only documents that match a Bloom filter of the log are shuffled and sent to Python. This scans `trees_df` twice, so
    it should be materialized. An edit's offset depends on all preceding edits, so a single task replays each document's
    edits. They are streamed in sorted order and never need to fit in memory at once.

    Log rows are deduplicated, null steps sort first, and ties are broken by `start`. Edits with an unknown or null
    document ID are ignored. Rows of `trees_df` that share an ID each receive all edits for that ID.
    """
    spark = trees_df.sparkSession
    limit_arrow_batch_size(spark)
    numeric_columns = [
        F.col(name).cast("long") for name in ("doc_id", "start", "length")
    ]
    edits_df = log_df.select(
        *numeric_columns, "step", sanitize_text("replacement").alias("replacement")
    )
    edits_df = stage(edits_df.filter("doc_id IS NOT NULL").distinct(), "edits")
    trees_df = trees_df.select("doc_id", "text", "char_sums", "token_sums", "n_tokens")
    candidates_df, unchanged_df = split_by_bloom_filter(trees_df, edits_df, ["doc_id"])
    candidates_df = stage(
        candidates_df.withColumn("row", F.monotonically_increasing_id()), "touched"
    )

    matched_edits_df = salted_lookup(
        edits_df, candidates_df.select("doc_id", "row"), ["doc_id"], "step", "inner"
    )
    replay_df = candidates_df.unionByName(
        matched_edits_df, allowMissingColumns=True
    ).repartition(get_compute_partition_count(spark), "row")
    replay_df = replay_df.sortWithinPartitions(
        "row", F.isnull("text"), "step", "start", "length", "replacement"
    )
    replay_edits = partial(
        _replay_edit_log, spark.sparkContext.broadcast(vars(vocabulary)), leaf_chars
    )
    edited_df = replay_df.drop("step").mapInArrow(
        replay_edits, f"{TREE_SCHEMA}, n_tokens_before long"
    )
    return edited_df.unionByName(
        unchanged_df.selectExpr(
            "*", "0L AS encoded_chars", "n_tokens AS n_tokens_before"
        )
    )


class _LeafTokenCounter:
    """Splits text into leaves and counts the tokens in each."""

    def __init__(self, vocabulary: Vocabulary, leaf_chars: int) -> None:
        leaf_pattern = rf"(?s).{{{leaf_chars},}}?(?:{vocabulary.firm_boundary})(?=.{{{leaf_chars}}})|.+"
        self.words, self.runs = (
            PinnedPattern(pattern, vocabulary.disputed)
            for pattern in (vocabulary.pattern, leaf_pattern)
        )
        self.ranks = vocabulary.ranks
        self.encoding = tiktoken.Encoding(
            "",
            pat_str=vocabulary.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def leaves(self, text: str) -> list[Leaf]:
        return [
            (len(leaf_text), self._count(leaf_text))
            for leaf_text in self.runs.findall(text)
        ]

    def _count(self, leaf_text: str) -> int:
        if len(leaf_text) < LONG_LEAF_THRESHOLD:
            return len(self.encoding.encode_ordinary(leaf_text))
        return sum(
            len(bpe_encode_word(word.encode(), self.ranks))
            for word in self.words.findall(leaf_text)
        )


def _with_ancestors(leaves: tuple[int, ...]) -> list[int]:
    nodes = level = list(leaves)
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


def _build_tree_batches(
    vocabulary: Broadcast, leaf_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = _LeafTokenCounter(Vocabulary(**vocabulary.value), leaf_chars)
    for batch in batches:
        texts = batch["text"].to_pylist()
        trees = [SegmentTree.over(counter.leaves(text)) for text in texts]
        yield _trees_to_record_batch(
            batch["doc_id"], texts, trees, [len(text) for text in texts]
        )


def _apply_edits_to_batches(
    vocabulary: Broadcast, leaf_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = _LeafTokenCounter(Vocabulary(**vocabulary.value), leaf_chars)
    for batch in batches:
        sums = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("char_sums", "token_sums")
        )
        trees = [
            SegmentTree(chars.tolist(), tokens.tolist())
            for chars, tokens in zip(*sums, strict=True)
        ]
        results = map(
            partial(_edit_text, counter),
            batch["text"].to_pylist(),
            trees,
            batch["edits"].to_pylist(),
        )
        texts, encoded_chars = zip(*results, strict=True)
        yield _trees_to_record_batch(
            batch["doc_id"], texts, trees, encoded_chars
        ).append_column("n_tokens_before", batch["n_tokens"])


def _replay_edit_log(
    vocabulary: Broadcast, leaf_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replay edits from a sorted stream in which each tree row is followed by its edit rows."""
    counter = _LeafTokenCounter(Vocabulary(**vocabulary.value), leaf_chars)
    documents = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("row")
    )
    while True:
        results, buffered_chars = [], 0
        for _, rows in documents:
            tree_row = next(rows)
            tree = SegmentTree(tree_row["char_sums"], tree_row["token_sums"])
            text, encoded_chars = _edit_text(counter, tree_row["text"], tree, rows)
            results.append(
                (tree_row["doc_id"], text, tree, encoded_chars, tree_row["n_tokens"])
            )
            buffered_chars += len(text)
            if buffered_chars >= BATCH_BYTES or len(results) >= TREES_PER_BATCH:
                break
        if not results:
            return
        doc_ids, *edited_columns, n_tokens_before = zip(*results, strict=True)
        yield _trees_to_record_batch(
            pa.array(doc_ids, pa.int64()), *edited_columns
        ).append_column("n_tokens_before", pa.array(n_tokens_before))


def _edit_text(
    counter: _LeafTokenCounter,
    text: str,
    tree: SegmentTree,
    edits: Iterable[dict] | None,
) -> tuple[str, int]:
    """Apply edits to `text`, updating `tree` in place. Return the new text and the number of characters re-encoded."""
    encoded_chars = 0
    for edit in edits or ():
        if edit is None or edit["start"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
        (first_leaf, region_start), (last_leaf, last_leaf_start) = tree.locate(
            start - 1
        ), tree.locate(end)
        region_end = last_leaf_start + tree.chars[last_leaf]
        region = (
            text[region_start:start]
            + (edit["replacement"] or "")
            + text[end:region_end]
        )
        tree.replace(first_leaf, last_leaf, counter.leaves(region))
        text = text[:region_start] + region + text[region_end:]
        encoded_chars += len(region)
    return text, encoded_chars


def _trees_to_record_batch(
    doc_ids: pa.Array,
    texts: list[str],
    trees: list[SegmentTree],
    encoded_chars: list[int],
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": pa.array(texts, pa.string()),
            "char_sums": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
            "token_sums": pa.array(
                [tree.tokens for tree in trees], pa.list_(pa.int32())
            ),
            "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
            "encoded_chars": pa.array(encoded_chars, pa.int64()),
        }
    )
