"""Similarity self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Documents with identical n-gram sets are deduplicated, with the smallest id as their representative.
2. Representatives are shuffled by band hash. Those that share a bucket become candidates.
3. Candidates are partitioned into cells of bounded size, with neighbours co-located.
4. Neighbours that span several cells form a dense group. Each member is compared with its cell's consensus, the
   n-grams held by a majority of the cell. Members so close to the consensus that any two must be linked form a core,
   whose link count follows from its size.
5. N-gram frequencies are computed for the remaining members of dense groups. A member is `LONE` if it has too many
   unique n-grams to be linked with any of the others, and `LOOSE` otherwise.
6. Two cells that share a bucket form a tile, unless their kinds or set sizes rule out verification before any text is
   shuffled. Each tile is verified on full n-gram sets in one task and returns a link count and one edge per document.

Every candidate pair belongs to exactly one core or tile, or is provably not a link. Bucket sizes are not capped, yet
pairs are never materialised as rows. A very large group of near-duplicates, or of texts that only share a template,
is processed in linear time. Only its `LOOSE` members are compared with all the others.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkline.llm.batches import list_array, select_text_columns, split_batches_by_bytes
from rinkline.llm.components import connected_components, assign_duplicate_clusters
from rinkline.llm.selecting import split_by_bloom_filter, bloom_anti_join
from rinkline.llm.shingles import Banding, shingle_sets, pairwise_jaccard
from rinkline.operators.skew import with_salted_group_aggregates
from rinkline.session import get_compute_partition_count
from rinkline.sources.storage import stage

SKETCH_SCHEMA = (
    "id long, version long, fingerprint binary, size int, buckets array<long>"
)
# Small enough for a slice's n-grams to stay in the CPU cache across repeated hashing passes.
SLICE_BYTES = 512 << 10
# For cell sizing, a document with more n-grams than this counts as proportionally more than one document.
TYPICAL_SET_SIZE = 1000
# The core membership bound is tightened by this margin so rounding never admits a false positive link.
TOLERANCE = 1e-6
# Candidate kinds: UNCROWDED is outside any dense group; the other three classify the members of one.
UNCROWDED, CORE, LONE, LOOSE = range(4)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99999,
    *,
    max_hashes: int = 256,
    cell_documents: int = 600,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose sets of `width`-word n-grams have a Jaccard similarity of at least `threshold`.

    Returns one row per document: `doc_id`, `class_id` (the smallest id in its connected component), `n_links` (the
    number of directly linked documents, including exact duplicates) and `kept` (whether it is its cluster's
    representative). There are no false positives. A pair exactly at the threshold is found with probability `recall`,
    and more similar pairs with higher probability.

    Case and whitespace are ignored, and texts are never truncated. A text with fewer than `width` words links only to
    its exact duplicates; a null or blank text links to nothing. Rows with a null id are dropped. Rows that share an id
    are treated as one document, using the text with the smallest hash. Empty input gives empty output.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    texts = select_text_columns(docs, id_column, text_column).filter(
        "doc_id IS NOT NULL"
    )
    texts = texts.selectExpr("doc_id AS id", "xxhash64(text) AS version", "text")
    sketches = stage(
        texts.mapInArrow(
            partial(_compute_sketches, width, banding, seed), SKETCH_SCHEMA
        ),
        "sketches",
    )
    members = stage(_group_exact_duplicates(sketches), "copies")
    buckets = stage(
        _find_candidate_buckets(
            bloom_anti_join(sketches, members.filter("id <> representative"), "id")
        ),
        "buckets",
    )
    candidates = (
        buckets.groupBy("id").agg(F.min("leader").alias("anchor")).join(members, "id")
    )
    cells = _assign_cells(
        candidates.withColumn("kind", F.lit(UNCROWDED)), cell_documents
    )
    if not cells.filter("parts > 1").isEmpty():
        cells = _assign_cells(
            _classify_dense_groups(cells, texts, width, threshold), cell_documents
        )

    tiles = _build_comparison_tiles(texts, cells, buckets, threshold).groupBy(
        "task", "low", "high"
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _verify(tile, width, threshold), "id long, links long, root long"
    )
    core_links = cells.filter(F.col("kind") == CORE).selectExpr(
        "id", "documents - copies AS links", "root"
    )
    links = stage(tile_links.unionByName(core_links), "links")
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    clusters = assign_duplicate_clusters(
        members, link_counts, connected_components(links.select("id", "root"))
    )
    return clusters.selectExpr(
        "id AS doc_id", "class_id", "n_links", "id = class_id AS kept"
    )


def keep_cluster_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `jaccard_join` marked as kept, with all columns and deduplicated by id."""
    docs = docs.filter("doc_id IS NOT NULL")
    dropped_ids = clusters.filter("NOT kept").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType), "kept"
    )
    duplicate_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .selectExpr("doc_id", "true AS kept")
    )
    flagged_ids = stage(dropped_ids.union(duplicate_ids), "listed")
    possible_matches, unmatched = split_by_bloom_filter(docs, flagged_ids, ["doc_id"])
    retained = possible_matches.join(
        flagged_ids.filter("NOT kept"), "doc_id", "left_anti"
    )
    deduplicated = retained.groupBy("doc_id").agg(
        F.min_by(F.struct(retained["*"]), F.xxhash64("text")).alias("row")
    )
    return unmatched.unionByName(deduplicated.select("row.*"))


def _compute_sketches(
    width: int, banding: Banding, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, SLICE_BYTES):
        sets = shingle_sets(batch["text"], width)
        has_words = (
            pc.binary_length(pc.utf8_trim_whitespace(batch["text"])).to_numpy() > 0
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "version": batch["version"],
                "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "size": np.array([len(shingles) for shingles in sets], np.int32)
                * has_words,
                "buckets": list_array(
                    np.arange(len(sets) + 1) * banding.bands,
                    banding.hashes(sets, seed).ravel(),
                ),
            }
        )


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return one row per document, with the `representative` and number of `copies` of its n-gram set."""
    sketch = F.min(F.struct("version", "fingerprint", "size")).alias("sketch")
    unique_docs = (
        sketches.groupBy("id")
        .agg(sketch)
        .selectExpr("id", "sketch.*", "if(sketch.size = 0, id, 0) AS blank")
    )
    members = with_salted_group_aggregates(
        unique_docs,
        ["fingerprint", "blank"],
        "id",
        representative=F.min("id"),
        copies=F.count("*"),
    )
    return members.drop("fingerprint", "blank")


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the entries of all buckets with multiple documents, with each bucket's smallest id as `leader`."""
    entries = sketches.filter("size > 0").select(
        "id", F.explode("buckets").alias("bucket")
    )
    shared_buckets = stage(
        entries.groupBy("bucket").count().filter("count > 1"), "shared"
    )
    possible_matches, _ = split_by_bloom_filter(entries, shared_buckets, ["bucket"])
    with_id_range = with_salted_group_aggregates(
        possible_matches, ["bucket"], "id", leader=F.min("id"), last=F.max("id")
    )
    return with_id_range.filter("leader <> last").drop("last")


def _assign_cells(candidates: DataFrame, cell_documents: int) -> DataFrame:
    """Assign each candidate a `cell`, hash-partitioning each (`anchor`, `kind`) group into `parts` cells by id.

    The anchor is the candidate's smallest neighbour id, or its core id if it is in a core. A group's cells are
    numbered consecutively from `first_cell`.
    """
    candidates = candidates.select("id", "version", "size", "copies", "anchor", "kind")
    num_cells = F.ceil(
        F.sum(F.greatest("size", F.lit(TYPICAL_SET_SIZE)))
        / (TYPICAL_SET_SIZE * cell_documents)
    )
    group_aggs = {"parts": num_cells, "documents": F.sum("copies"), "root": F.min("id")}
    size_aggs = {"smallest": F.min("size"), "largest": F.max("size")}
    cells = with_salted_group_aggregates(
        candidates, ["anchor", "kind"], "id", **group_aggs, **size_aggs
    )
    cells = cells.withColumn(
        "first_cell", F.shiftright(F.xxhash64("anchor", "kind"), 1)
    )
    return stage(
        cells.withColumn("cell", F.expr("first_cell + pmod(xxhash64(id), parts)")),
        "cells",
    )


def _join_texts(cells: DataFrame, texts: DataFrame) -> DataFrame:
    possible_matches, _ = split_by_bloom_filter(texts, cells, ["id"])
    return possible_matches.join(cells, ["id", "version"]).dropDuplicates(
        ["id", "version"]
    )


def _classify_dense_groups(
    cells: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Assign a `kind` to each member of a dense group, and set the `anchor` of core members to their core id.

    A set that shares only s of its n n-grams with the union of the others has a similarity of at most s / n with each.
    """
    dense_cells = _join_texts(cells.filter("parts > 1"), texts).select(
        "cell", "id", "text"
    )
    dense_cells = dense_cells.repartition(
        get_compute_partition_count(cells.sparkSession), "cell"
    ).groupBy("cell")
    split_rows = dense_cells.applyInArrow(
        lambda cell: _split_by_consensus(cell, width, threshold),
        "id long, core long, gram long",
    )
    split_rows = stage(split_rows, "crowds")
    ngrams = (
        split_rows.filter("gram IS NOT NULL")
        .groupBy("gram")
        .agg(F.count("*").alias("cells"), F.max("id").alias("id"))
    )
    unique_counts = (
        ngrams.filter("cells = 1 AND id IS NOT NULL")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    doc_stats = (
        split_rows.filter("core IS NOT NULL")
        .select("id", "core")
        .unionByName(unique_counts, allowMissingColumns=True)
    )
    kind = F.when(F.col("parts") == 1, UNCROWDED).when(F.isnotnull("core"), CORE)
    kind = kind.when(F.expr("(size - own) / size") < threshold, LONE).otherwise(LOOSE)
    updated_columns = {"anchor": F.coalesce("core", "anchor"), "kind": kind}
    return cells.join(stage(doc_stats, "verdicts"), "id", "left").withColumns(
        updated_columns
    )


def _build_comparison_tiles(
    texts: DataFrame, cells: DataFrame, buckets: DataFrame, threshold: float
) -> DataFrame:
    """Replicate each candidate's text for every cell it must be compared with. (`low`, `high`) is the tile key.

    A core, or the `LONE` members of a dense group, appears in a bucket as a single entry regardless of how many cells
    it spans. Matching such an entry means matching all of its cells. Large tiles come from groups with many cells, so
    the tiles between two groups are distributed round-robin across tasks.
    """
    is_collapsed = F.col("kind").isin(CORE, LONE)
    first_cell = F.when(is_collapsed, F.col("first_cell")).otherwise(F.col("cell"))
    last_cell = F.when(is_collapsed, F.expr("first_cell + parts - 1")).otherwise(
        F.col("cell")
    )
    entry = F.struct(
        first_cell.alias("first"),
        last_cell.alias("last"),
        "parts",
        "kind",
        "smallest",
        "largest",
    )
    entries = buckets.join(cells.select("id", entry.alias("entry")), "id")
    matches = with_salted_group_aggregates(
        entries, ["bucket"], "id", others=F.sort_array(F.collect_set("entry"))
    )
    matches = matches.groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_set("others"))).alias("others")
    )
    matches = cells.join(matches, "id").withColumn(
        "others",
        F.filter("others", lambda other: _needs_verification(other, threshold)),
    )
    matches = stage(
        matches.filter("size(others) > 0").select(
            "id", "version", "copies", "cell", "parts", "others"
        ),
        "met",
    )

    num_tasks = get_compute_partition_count(cells.sparkSession)
    tiles = _join_texts(matches, texts).withColumn("other", F.explode("others"))
    tiles = tiles.withColumn(
        "partner", F.explode(F.sequence("other.first", "other.last"))
    )
    tiles = tiles.withColumns(
        {"low": F.least("cell", "partner"), "high": F.greatest("cell", "partner")}
    )
    tile_index = F.expr(
        f"pmod(low, {num_tasks}) * if(cell = high, parts, other.parts) + pmod(high, {num_tasks})"
    )
    # A single-cell group compared with itself would otherwise map only to even-numbered tasks.
    tile_index = F.when(F.expr("low = high AND parts = 1"), F.col("low")).otherwise(
        tile_index
    )
    task = F.pmod(tile_index, F.lit(num_tasks)).cast("int").alias("task")
    return tiles.select(
        task, "low", "high", "cell", "id", "copies", "text"
    ).repartitionById(num_tasks, "task")


def _needs_verification(other: Column, threshold: float) -> Column:
    """Return whether a text comparison is needed to find a candidate's links to the bucket entry `other`."""
    kind, size = F.col("kind"), F.col("size")
    same_core = (kind == CORE) & (other["first"] == F.col("first_cell"))
    cannot_link = ((kind == LONE) & other["kind"].isin(LONE, LOOSE)) | (
        (kind == LOOSE) & (other["kind"] == LONE)
    )
    return (
        ~same_core
        & ~cannot_link
        & (size / other["smallest"] >= threshold)
        & (other["largest"] / size >= threshold)
    )


def _compute_shingle_sets(docs: pa.Table, width: int) -> list[np.ndarray]:
    batches = split_batches_by_bytes(docs.to_batches(), SLICE_BYTES)
    return [
        shingles for batch in batches for shingles in shingle_sets(batch["text"], width)
    ]


def _split_by_consensus(cell: pa.Table, width: int, threshold: float) -> pa.Table:
    """Return the documents close to a cell's consensus, with the consensus hash as a `core` id shared across cells.

    If two sets together lack m n-grams of a consensus of size c and have e extra n-grams, their similarity is at least
    (c - m) / (c + e). Each core member may use at most half of the deviation this bound allows. A core smaller than
    half the cell would save little work, so its members are verified in tiles instead.

    Additional rows list each distinct `gram` of the non-core documents, with `id` set if only one of them contains it.
    """
    sets = _compute_shingle_sets(cell, width)
    sizes = np.array([len(shingles) for shingles in sets])
    ngrams, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
    consensus = ngrams[2 * doc_freqs > len(sets)]
    overlap = np.array(
        [
            len(np.intersect1d(shingles, consensus, assume_unique=True))
            for shingles in sets
        ]
    )
    deviation = (len(consensus) - overlap) + threshold * (sizes - overlap)
    is_core = deviation <= (1 - threshold) * len(consensus) / 2 - TOLERANCE
    core_ids = np.full(len(sets), xxhash.xxh3_64_intdigest(consensus), np.uint64).view(
        np.int64
    )
    is_core &= is_core.mean() >= 0.5
    non_core_mask = np.repeat(~is_core, sizes)
    ngrams, first_idx, doc_freqs = np.unique(
        np.concatenate(sets)[non_core_mask], return_index=True, return_counts=True
    )
    owner_ids = pa.array(
        np.repeat(cell["id"].to_numpy(), sizes)[non_core_mask][first_idx],
        mask=doc_freqs > 1,
    )
    ngram_rows = pa.table({"id": owner_ids, "gram": ngrams.view(np.int64)})
    return pa.concat_tables(
        [pa.table({"id": cell["id"], "core": core_ids}).filter(is_core), ngram_rows],
        promote_options="default",
    )


def _verify(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Return each linked document's link count within a tile and the smallest id in its connected component there."""
    tile = tile.sort_by("id")
    ids, cells, copies = (tile[name].to_numpy() for name in ("id", "cell", "copies"))
    adjacency = pairwise_jaccard(_compute_shingle_sets(tile, width)) >= threshold
    if tile["low"][0] != tile["high"][0]:
        adjacency &= cells[:, None] != cells
    return pa.table(
        {
            "id": ids,
            "links": adjacency @ copies,
            "root": ids[_component_roots(adjacency)],
        }
    ).filter(adjacency.any(axis=1))


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        next_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(next_roots, roots):
            return roots
        roots = next_roots[next_roots]
