"""Near-duplicate embedding detection with NN-descent (Dong et al., 2011).

A link is a pair of vectors with the same label whose cosine similarity is at least the threshold.

1. Identical vectors are deduplicated, keeping the smallest id as their representative.
2. Each vector's neighbour list is initialized from the vectors near it in several random-projection orderings.
3. In each round, a vector's neighbours are compared pairwise, and better candidates replace worse ones in their lists.
4. A list that contains only links is saturated and doubles in capacity. A vector that saturates the maximum capacity is
   dense (`crowded`), and its links are counted exactly without being materialized. Dense vectors connected through the
   lists form a dense cluster. Members within half the threshold angle of the centroid form its core and are all linked
   to each other. Non-core members are compared with the whole cluster in tiles.
5. The cluster's external candidates (`is_guest`) are compared with it in the same way. These are all other vectors with
   its label whose angle to the centroid is at most the cluster radius plus the threshold angle. If one links to the
   cluster, their components are merged.
6. Recall is audited by comparing a sample with all vectors, growing the sample until it has enough links for an
   estimate. If recall is too low, the descent continues with more orderings. After the last attempt, the search falls
   back to a tiled all-pairs comparison within each label.

Steps 2 and 3 plan their comparisons on ids only and split them into blocks of bounded size that follow each label's
ordering. A vector is then shuffled once to each block that needs it, however many comparisons it takes part in there.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkline.llm.batches import split_batches_by_rows
from rinkline.llm.components import connected_components, assign_duplicate_clusters
from rinkline.llm.selecting import deterministic_sample
from rinkline.llm.vectors import l2_normalize, is_finite, deduplicate_vectors
from rinkline.operators.skew import lookup, salted_lookup, with_salted_group_aggregates
from rinkline.session import get_compute_partition_count
from rinkline.sources.storage import stage

CANDIDATE_SCHEMA = "id long, other long, merit double"
LINK_COUNT_SCHEMA = "id long, links long"
# A neighbour's score (`merit`) is its cosine, but links get a pseudorandom score in [LINK_SCORE, LINK_SCORE + 1). This
# makes a saturated list an unbiased sample of the links, so it does not converge on the tightest subcluster.
LINK_SCORE = 2.0
HASH_MULTIPLIER = 0x2545F4914F6CDD1D
CODE_BITS = 48
# Shrinks a cluster's core and widens its search radius, so that rounding errors neither add nor drop a link.
TOLERANCE = 1e-9

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the NN-descent search.

    Neighbour lists grow from `neighbours` to `max_neighbours` entries. They are initialized from `orders` orderings, in
    which each vector is compared with about `window` others on either side. The descent stops after `max_rounds`, or
    when a round finds no new link and updates at most a `settled` fraction of the entries. The recall audit samples
    `audit_rows` vectors and quadruples the sample until `audit_links` of them have a link or it reaches
    `max_audit_rows`, which bounds the broadcast size. The audit passes at `target_recall`. Each attempt uses twice as
    many new orderings as the previous one, and after `max_attempts` the search falls back to exact comparison. A
    comparison block holds at most about `block_values` vector components.
    """

    neighbours: int = 6
    max_neighbours: int = 48
    orders: int = 8
    window: int = 256
    max_rounds: int = 12
    settled: float = 0.02
    block_values: int = 1 << 22
    tile_rows: int = 1024
    audit_rows: int = 1000
    audit_links: int = 50
    max_audit_rows: int = 32_000
    target_recall: float = 0.99
    max_attempts: int = 4
    seed: int = 0


def near_duplicates(
    df: DataFrame,
    threshold: float = 0.98,
    settings: NNDescentConfig = NNDescentConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `threshold` and whose labels, if any, match.

    Returns one row per vector: `vec_id`, `n_links` (number of directly linked vectors), `component_id` (smallest id in
    its connected component), `kept` (whether `vec_id` equals `component_id`) and `audited_recall` (mean fraction of a
    sampled vector's links that were found, or null if no sampled vector has a link). There are no false positives.

    A vector is never linked if it is null or zero, has a null or non-finite component, or has a null label. Shorter
    vectors are zero-padded. Rows with a null id are dropped, and the rest are deduplicated by id. Empty input gives
    empty output.
    """
    label = F.col(label_column).cast("string") if label_column else F.lit("")
    vectors = stage(
        deduplicate_vectors(df, id_column, label=label, vector=F.col(vector_column)),
        "vectors",
    )
    is_valid = (
        is_finite("vector")
        & F.exists("vector", lambda x: x != 0)
        & F.col("label").isNotNull()
    )
    duplicate_aggs = {"representative": F.min("id"), "copies": F.count("*")}
    grouped = stage(
        with_salted_group_aggregates(
            vectors.filter(is_valid), ["label", "vector"], "id", **duplicate_aggs
        ),
        "copies",
    )
    invalid = vectors.filter(~is_valid).selectExpr(
        "id", "id AS representative", "1L AS copies"
    )
    search = _NNDescentSearch(
        grouped.filter("id = representative").drop("representative"),
        threshold,
        settings,
    )

    graph = None
    for attempt in range(settings.max_attempts):
        orderings = search.line_up(attempt)
        graph = search.descend(search.seed(graph, orderings), orderings)
        link_counts, components = search.links(graph)
        if (
            recall := search.audit(link_counts, attempt)
        ) is None or recall >= settings.target_recall:
            break
    else:
        log.warning(
            "The audited recall is only %.4f, so all vectors of each label are compared.",
            recall,
        )
        link_counts, components = search.links(search.exact_graph())
        recall = search.audit(link_counts, attempt)
    clusters = assign_duplicate_clusters(
        invalid.unionByName(grouped.select(invalid.columns)), link_counts, components
    )
    result = clusters.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id = class_id AS kept"
    )
    return result.withColumn("audited_recall", F.lit(recall).cast("double"))


class _NNDescentSearch:
    """Runs the search's Spark jobs over `points`, the distinct valid vectors (`id`, `label`, `vector`, `copies`)."""

    def __init__(
        self, points: DataFrame, threshold: float, settings: NNDescentConfig
    ) -> None:
        self.points = points
        self.settings = settings
        self.partitions = get_compute_partition_count(points.sparkSession)
        self.tasks = _ComparisonKernels(
            points.agg(F.max(F.size("vector"))).first()[0] or 1, threshold, settings
        )
        self.block_seats = max(
            settings.block_values // self.tasks.width, 3 * settings.window
        )

    def line_up(self, attempt: int) -> DataFrame:
        """Assign each vector a slot (`seat`) in each new random ordering (`line`). A label's orderings are adjacent."""
        hashed_schema = (
            f"{self.points.drop('vector').schema.toDDL()}, codes array<long>"
        )
        hashed = stage(
            self.points.mapInArrow(partial(self.tasks.project, attempt), hashed_schema),
            "codes",
        )
        sort_keys = ["label", "line", "code", "id"]
        orderings = hashed.selectExpr(
            "id", "label", "posexplode(codes) AS (line, code)"
        )
        # The sort keys are unique, so a retried task assigns the same slots.
        orderings = orderings.repartitionByRange(
            self.partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return stage(
            orderings.select(
                "id", "line", F.monotonically_increasing_id().alias("seat")
            ),
            "lines",
        )

    def seed(self, graph: DataFrame | None, orderings: DataFrame) -> DataFrame:
        """Seed the graph with candidates from the vectors that are near each other in `orderings`."""
        slots = orderings.selectExpr(
            f"seat div {self.block_seats} AS block", "seat", "id"
        )
        return self._merge(
            graph,
            self._in_blocks(
                slots, self.points.drop("copies"), self.tasks.meet_in_order
            ),
        )

    def descend(self, graph: DataFrame, orderings: DataFrame) -> DataFrame:
        """Refine the graph with neighbours of neighbours until it converges or reaches `max_rounds`."""
        new_link_count = F.count_if(F.col("fresh") & (F.col("merit") >= LINK_SCORE))
        score_cutoff = (
            F.when(F.col("crowded"), float("inf"))
            .otherwise(F.col("merit"))
            .alias("to_beat")
        )
        for _ in range(self.settings.max_rounds):
            point_data = self.points.select("id", "vector").join(
                graph.filter("last").select("id", score_cutoff), "id", "left"
            )
            graph = self._merge(
                graph,
                self._in_blocks(
                    self._circles(graph, orderings),
                    point_data,
                    self.tasks.meet_in_circles,
                ),
            )
            n_entries, n_updated, n_new_links = graph.agg(
                F.count("*"), F.count_if("fresh"), new_link_count
            ).first()
            if not n_new_links and n_updated <= self.settings.settled * n_entries:
                break
        return graph

    def links(self, graph: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the link count (`links`) of each linked vector, and the connected components."""
        graph_links = graph.filter(F.col("merit") >= LINK_SCORE)
        # One link is enough to attach a dense vector: components this leaves split are merged via external candidates.
        spanning_edges = graph_links.filter("crowded").groupBy("id").agg(F.min("other"))
        partial_components = connected_components(
            graph_links.filter("NOT crowded")
            .select("id", "other")
            .union(spanning_edges)
        )
        dense_ids = graph_links.filter("crowded AND last").select("id", "crowded")
        endpoints = (
            self.points.select("id", "copies")
            .join(dense_ids, "id", "left")
            .toDF("other", "links", "other_crowded")
        )
        edges = (
            graph_links.filter("NOT crowded")
            .selectExpr("stack(2, id, other, other, id) AS (id, other)")
            .distinct()
        )
        edges = lookup(lookup(edges, endpoints, ["other"]), dense_ids, ["id"])
        sparse_links = edges.filter("crowded IS NULL AND other_crowded IS NULL").select(
            "id", "links"
        )
        dense_links = stage(
            self._crowded_links(dense_ids.select("id"), partial_components).filter(
                "links > 0"
            ),
            "crowded-links",
        )
        components = connected_components(
            partial_components.unionByName(dense_links.select("id", "component"))
        )
        link_counts = sparse_links.unionByName(dense_links.select("id", "links"))
        return (
            stage(
                link_counts.groupBy("id").agg(F.sum("links").alias("links")), "counts"
            ),
            components,
        )

    def audit(self, link_counts: DataFrame, attempt: int) -> float | None:
        """Estimate mean per-vector recall by comparing a sample with all vectors. Return None if it has no links."""
        settings = self.settings
        sample_size = self.settings.audit_rows
        while True:
            sample = deterministic_sample(
                self.points, "id", sample_size, settings.seed + attempt
            ).toArrow()
            broadcast_sample = self.points.sparkSession.sparkContext.broadcast(
                sample.combine_chunks()
            )
            ground_truth = self.points.mapInArrow(
                partial(self.tasks.count_true_links, broadcast_sample),
                LINK_COUNT_SCHEMA,
            )
            comparison = (
                ground_truth.groupBy("id")
                .agg(F.sum("links").alias("true_links"))
                .join(link_counts, "id", "left")
            )
            n_linked, recall = comparison.selectExpr(
                "count(*)", "avg(coalesce(links, 0) / true_links)"
            ).first()
            if (
                n_linked >= settings.audit_links
                or len(sample) < sample_size
                or sample_size >= settings.max_audit_rows
            ):
                return recall
            sample_size = min(4 * sample_size, settings.max_audit_rows)

    def exact_graph(self) -> DataFrame:
        """Build the neighbour lists by tiled all-pairs comparison within each label. Takes quadratic time."""
        rows = with_salted_group_aggregates(
            self.points, ["label"], "id", parts=self._parts(F.lit(True))
        )
        tiles = rows.selectExpr(
            "*",
            "pmod(xxhash64(id), parts) AS part",
            "explode(sequence(0, parts - 1)) AS meets",
        )
        tiles = tiles.selectExpr(
            "*", "least(part, meets) AS low", "greatest(part, meets) AS high"
        )
        tile_keys = ["label", "low", "high"]
        kernels = self.tasks
        tiles = tiles.repartition(self.partitions, *tile_keys).groupBy(*tile_keys)
        return self._merge(
            None,
            tiles.applyInArrow(
                lambda tile: kernels.link_in_tile(tile), CANDIDATE_SCHEMA
            ),
        )

    def _merge(self, graph: DataFrame | None, candidates: DataFrame) -> DataFrame:
        """Merge `candidates` into the graph, keeping each vector's top-scoring neighbours.

        A list's capacity doubles until it exceeds the number of links in it or reaches `max_neighbours`.
        """
        entries = candidates.withColumn("fresh", F.lit(True))
        if graph is not None:
            entries = entries.unionByName(
                graph.selectExpr("id", "other", "merit", "false AS fresh")
            )
        entries = entries.groupBy("id", "other").agg(
            F.max("merit").alias("merit"), F.min("fresh").alias("fresh")
        )
        min_k = self.settings.neighbours
        max_k = self.settings.max_neighbours
        id_window = Window.partitionBy("id")
        entries = entries.withColumn(
            "place", F.row_number().over(id_window.orderBy(F.desc("merit"), "other"))
        )
        entries = entries.filter(F.col("place") <= max_k)
        entries = entries.withColumn(
            "links", F.count_if(F.col("merit") >= LINK_SCORE).over(id_window)
        )
        doublings = F.greatest(F.ceil(F.log2((F.col("links") + 1) / min_k)), F.lit(0))
        entries = entries.withColumn(
            "room", F.least(min_k * F.pow(F.lit(2), doublings), F.lit(max_k))
        )
        columns = (
            "id",
            "other",
            "merit",
            "fresh",
            "place = room AS last",
            f"links = {max_k} AS crowded",
        )
        return stage(entries.filter("place <= room").selectExpr(*columns), "graph")

    def _in_blocks(
        self,
        slots: DataFrame,
        point_data: DataFrame,
        kernel: Callable[[pa.Table], pa.Table],
    ) -> DataFrame:
        """Generate candidates by applying `kernel` to each `block` of `slots`.

        The kernel receives one row per id, with its `point_data` columns and its slots in that block (`seats`).
        """
        slots_by_id = slots.groupBy("block", "id").agg(
            F.collect_list("seat").alias("seats")
        )
        blocks = (
            lookup(slots_by_id, point_data, ["id"])
            .repartition(self.partitions, "block")
            .groupBy("block")
        )
        return blocks.applyInArrow(lambda block: kernel(block), CANDIDATE_SCHEMA)

    def _circles(self, graph: DataFrame, orderings: DataFrame) -> DataFrame:
        """Build the neighbourhoods that have new entries, and assign them to blocks for the local join.

        A neighbourhood is a vector, its neighbours and up to `max_neighbours` reverse neighbours. All members share
        that vector's slot (`seat`) in the first ordering. Neighbourhoods with nearby slots overlap most, so they are
        packed into the same `block`.
        """
        reverse_rank = F.row_number().over(
            Window.partitionBy("other").orderBy(F.desc("fresh"), F.desc("merit"), "id")
        )
        reverse_edges = graph.withColumn("turn", reverse_rank).filter(
            F.col("turn") <= self.settings.max_neighbours
        )
        members = graph.selectExpr(
            "id AS centre", "explode(array(id, other)) AS id", "fresh"
        )
        members = members.unionByName(
            reverse_edges.selectExpr("other AS centre", "id", "fresh")
        )
        neighbourhoods = members.groupBy("centre").agg(
            F.collect_set("id").alias("ids"), F.max("fresh").alias("fresh")
        )
        neighbourhoods = neighbourhoods.filter("fresh").join(
            orderings.filter("line = 0").selectExpr("id AS centre", "seat"), "centre"
        )
        neighbourhoods = neighbourhoods.withColumn(
            "stretch", F.expr(f"seat div {self.block_seats}")
        )
        neighbourhoods = neighbourhoods.withColumn(
            "filled",
            F.sum(F.size("ids")).over(Window.partitionBy("stretch").orderBy("seat")),
        )
        block_expr = f"xxhash64(stretch, filled div {self.block_seats}) AS block"
        return neighbourhoods.selectExpr(block_expr, "seat", "explode(ids) AS id")

    def _crowded_links(
        self, dense_ids: DataFrame, partial_components: DataFrame
    ) -> DataFrame:
        """Count each link that involves a dense vector at both endpoints, tagged with the dense cluster's `component`.

        A cluster's buckets (`part`) are numbered core first, then non-core members, then external candidates. Links
        within the core are derived from its size, and external candidates are not compared with each other. They get no
        buckets of their own if they fit into the non-core buckets.
        """
        members = self.points.join(dense_ids, "id").join(
            partial_components, "id", "left"
        )
        members = stage(
            members.withColumn("component", F.coalesce("component", "id")), "crowded"
        )
        if members.isEmpty():
            return members.selectExpr("id", "0L AS links", "component")
        centroids = self._centres(members)
        members = self._with_cores(members, centroids)
        columns = "component", "id", "vector", "copies"
        external = self._guests(members, centroids).selectExpr(
            *columns, "false AS in_core", "true AS is_guest"
        )
        rows = members.selectExpr(*columns, "in_core", "false AS is_guest").unionByName(
            external
        )
        in_core = F.col("in_core")
        is_external = F.col("is_guest")
        non_core_buckets = self._parts(~in_core & ~is_external)
        cluster_aggs = {
            "core_parts": self._parts(in_core),
            "loose_parts": non_core_buckets,
            "guest_parts": F.when(
                self._parts(~in_core) > non_core_buckets, self._parts(is_external)
            ).otherwise(0),
            "core_copies": F.sum(F.when(in_core, F.col("copies"))),
        }
        rows = with_salted_group_aggregates(rows, ["component"], "id", **cluster_aggs)
        tiles = rows.filter("loose_parts + guest_parts > 0").selectExpr(
            *(*columns, "is_guest"),
            """CASE WHEN in_core THEN pmod(xxhash64(id), core_parts)
                WHEN is_guest AND guest_parts > 0 THEN core_parts + loose_parts + pmod(xxhash64(id), guest_parts)
                ELSE core_parts + pmod(xxhash64(id), loose_parts) END AS part""",
            """explode(
                sequence(if(in_core, core_parts, 0), core_parts + loose_parts + if(is_guest, 0, guest_parts) - 1)
            ) AS meets""",
        )
        tiles = tiles.selectExpr(
            "*", "least(part, meets) AS low", "greatest(part, meets) AS high"
        )
        tile_keys = ["component", "low", "high"]
        kernels = self.tasks
        tiles = tiles.repartition(self.partitions, *tile_keys).groupBy(*tile_keys)
        tile_counts = tiles.applyInArrow(
            lambda tile: kernels.count_in_tile(tile),
            f"{LINK_COUNT_SCHEMA}, component long",
        )
        return tile_counts.unionByName(
            rows.filter(in_core).selectExpr(
                "id", "core_copies - copies AS links", "component"
            )
        )

    def _centres(self, members: DataFrame) -> DataFrame:
        """Compute each dense cluster's unnormalized centroid (`centre`) as the sum of its member vectors."""
        values = members.select(
            "component", F.posexplode(F.col("vector").cast("array<double>"))
        )
        sums = values.groupBy("component", "pos").agg(
            F.struct("pos", F.sum("col").alias("total")).alias("sum")
        )
        centroids = sums.groupBy("component").agg(
            F.sort_array(F.collect_list("sum"))["total"].alias("centre")
        )
        return stage(centroids, "centres")

    def _with_cores(self, members: DataFrame, centroids: DataFrame) -> DataFrame:
        """Add each cluster member's `cosine` similarity to the centroid and an `in_core` flag."""
        joined = salted_lookup(members, centroids, ["component"], "id", "inner").select(
            *members.columns, "centre"
        )
        schema = f"{members.schema.toDDL()}, cosine double, in_core boolean"
        return stage(joined.mapInArrow(self.tasks.mark_cores, schema), "cores")

    def _guests(self, members: DataFrame, centroids: DataFrame) -> DataFrame:
        """Return each cluster's external candidates with its `component`, comparing points and centroids in tiles."""
        clusters = members.groupBy("component", "label").agg(
            F.count("*").alias("size"), F.min("cosine").alias("cosine")
        )
        memberships = salted_lookup(
            members.select("id", "component"),
            clusters.drop("label", "cosine"),
            ["component"],
            "id",
        )
        points = (
            self.points.drop("copies")
            .join(memberships, "id", "left")
            .withColumn("is_centre", F.lit(False))
        )
        clusters = clusters.join(centroids, "component").selectExpr(
            *clusters.columns,
            "component AS id",
            "centre AS vector",
            "true AS is_centre",
        )
        rows = points.unionByName(clusters, allowMissingColumns=True)
        is_centroid = F.col("is_centre")
        bucket_counts = {
            "centre_parts": self._parts(is_centroid),
            "point_parts": self._parts(~is_centroid),
        }
        rows = with_salted_group_aggregates(rows, ["label"], "id", **bucket_counts)
        tiles = rows.filter("centre_parts > 0").selectExpr(
            "*",
            "pmod(xxhash64(id), if(is_centre, centre_parts, point_parts)) AS part",
            "explode(sequence(0, if(is_centre, point_parts, centre_parts) - 1)) AS meets",
        )
        tiles = tiles.selectExpr(
            "*",
            "if(is_centre, part, meets) AS centres",
            "if(is_centre, meets, part) AS points",
        )
        tile_keys = ["label", "centres", "points"]
        kernels = self.tasks
        tiles = tiles.repartition(self.partitions, *tile_keys).groupBy(*tile_keys)
        external = stage(
            tiles.applyInArrow(
                lambda tile: kernels.find_guests(tile), "id long, component long"
            ),
            "guests",
        )
        return lookup(external, self.points, ["id"], "inner")

    def _parts(self, condition: Column) -> Column:
        """Return the number of buckets of `tile_rows` rows needed for a group's rows that match `condition`."""
        return F.ceil(F.count_if(condition) / self.settings.tile_rows)


@dataclass(frozen=True)
class _ComparisonKernels:
    """Executor-side kernels, each of which processes a bounded number of vectors at a time."""

    width: int
    threshold: float
    settings: NNDescentConfig

    def project(
        self, attempt: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace each vector with one random-hyperplane hash code per ordering."""
        n_orderings = self.settings.orders << attempt
        hyperplanes = np.random.default_rng([self.settings.seed, attempt]).normal(
            size=(self.width, n_orderings * CODE_BITS)
        )
        for batch in split_batches_by_rows(batches, self.settings.tile_rows):
            sign_bits = (
                l2_normalize(batch["vector"], self.width) @ hyperplanes > 0
            ).reshape(len(batch), n_orderings, CODE_BITS)
            codes = pa.array(list(sign_bits @ (1 << np.arange(CODE_BITS))))
            yield batch.drop_columns("vector").append_column("codes", codes)

    def meet_in_order(self, block: pa.Table) -> pa.Table:
        """Generate candidates by comparing each window of sorted vectors with itself and the two adjacent windows."""
        ids = block["id"].to_numpy()
        vectors = l2_normalize(block["vector"], self.width)
        labels = pc.index_in(block["label"], block["label"].unique()).to_numpy()
        (sorted_rows, _), window, candidates = (
            _sort_by_slot(block),
            self.settings.window,
            [],
        )
        for start in range(0, len(sorted_rows), window):
            current = np.unique(sorted_rows[start : start + window])
            nearby = np.unique(sorted_rows[max(start - window, 0) : start + 2 * window])
            cosines = np.where(
                labels[current, None] == labels[nearby],
                vectors[current] @ vectors[nearby].T,
                -np.inf,
            )
            candidates.append(self._offers(ids[current], ids[nearby], cosines))
        return self._best(candidates)

    def meet_in_circles(self, block: pa.Table) -> pa.Table:
        """Run the NN-descent local join: compare the members of each neighbourhood pairwise."""
        ids = block["id"].to_numpy()
        vectors = l2_normalize(block["vector"], self.width)
        (sorted_rows, slots), cutoffs = (
            _sort_by_slot(block),
            block["to_beat"].fill_null(-np.inf).to_numpy()[:, None],
        )
        neighbourhoods = np.split(sorted_rows, np.flatnonzero(np.diff(slots)) + 1)
        return self._best(
            [
                self._offers(
                    ids[idx], ids[idx], vectors[idx] @ vectors[idx].T, cutoffs[idx]
                )
                for idx in neighbourhoods
            ]
        )

    def mark_cores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace `centre` with the vector's `cosine` to it and `in_core`, true within half the threshold angle."""
        min_core_cosine = math.sqrt(max(1 + self.threshold, 0) / 2) + TOLERANCE
        for batch in split_batches_by_rows(batches, self.settings.tile_rows):
            cosines = (
                l2_normalize(batch["vector"], self.width)
                * l2_normalize(batch["centre"], self.width)
            ).sum(axis=1)
            with_cosine = batch.drop_columns("centre").append_column(
                "cosine", pa.array(cosines)
            )
            yield with_cosine.append_column(
                "in_core", pa.array(cosines >= min_core_cosine)
            )

    def find_guests(self, tile: pa.Table) -> pa.Table:
        """Pair each dense cluster with the external points that the angular triangle inequality cannot prune.

        Between two clusters, only members of the smaller one become candidates of the other, so that no link is counted
        twice.
        """
        clusters = tile.filter(tile["is_centre"])
        points = tile.filter(pc.invert(tile["is_centre"]))
        radii, threshold_angle = (
            np.arccos(np.clip(x - TOLERANCE, -1, 1))
            for x in (clusters["cosine"].to_numpy(), self.threshold)
        )
        cosines = (
            l2_normalize(points["vector"], self.width)
            @ l2_normalize(clusters["vector"], self.width).T
        )
        # If the members cancel out or overflow, the centroid has no direction. The resulting NaN prunes nothing.
        too_far = (
            cosines < np.cos(np.minimum(radii + threshold_angle, np.pi)) - TOLERANCE
        )
        source_size, source_id = (
            points[name].fill_null(0).to_numpy()[:, None]
            for name in ("size", "component")
        )
        target_size, target_id = (
            clusters[name].to_numpy() for name in ("size", "component")
        )
        point_idx, cluster_idx = np.nonzero(
            ~too_far
            & (
                (source_size < target_size)
                | ((source_size == target_size) & (source_id < target_id))
            )
        )
        return pa.table(
            {"id": points["id"].take(point_idx), "component": target_id[cluster_idx]}
        )

    def count_in_tile(self, tile: pa.Table) -> pa.Table:
        """Count each vector's links to its paired bucket (`meets`), excluding links between two external candidates."""
        vectors = l2_normalize(tile["vector"], self.width)
        is_external = tile["is_guest"].to_numpy()
        linked = vectors @ vectors.T >= self.threshold
        linked &= tile["meets"].to_numpy()[:, None] == tile["part"].to_numpy()
        linked[np.ix_(is_external, is_external)] = False
        np.fill_diagonal(linked, False)
        return pa.table(
            {
                "id": tile["id"],
                "links": linked @ tile["copies"].to_numpy(),
                "component": tile["component"],
            }
        )

    def link_in_tile(self, tile: pa.Table) -> pa.Table:
        """Generate candidates from each vector's links to its paired bucket (`meets`)."""
        ids = tile["id"].to_numpy()
        vectors = l2_normalize(tile["vector"], self.width)
        pair_mask = (tile["meets"].to_numpy()[:, None] == tile["part"].to_numpy()) & (
            ids[:, None] != ids
        )
        linked = (vectors @ vectors.T >= self.threshold) & pair_mask
        has_link = linked.any(axis=1)
        candidates = self._offers(
            ids[has_link], ids, np.where(linked[has_link], self.threshold, -np.inf)
        )
        return pa.table(candidates, ["id", "other", "merit"])

    def count_true_links(
        self, sample: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute each sampled vector's exact link count against one partition."""
        ids = sample.value["id"].to_numpy()
        batch_size = self.settings.tile_rows
        link_counts = np.zeros(len(ids), np.int64)
        for batch in split_batches_by_rows(batches, batch_size):
            for sample_slice in (
                slice(start, start + batch_size)
                for start in range(0, len(ids), batch_size)
            ):
                linked = (
                    self._cosines(sample.value[sample_slice], batch) >= self.threshold
                )
                sample_idx, batch_idx = np.nonzero(
                    linked & (ids[sample_slice, None] != batch["id"].to_numpy())
                )
                np.add.at(
                    link_counts[sample_slice],
                    sample_idx,
                    batch["copies"].to_numpy()[batch_idx],
                )
        yield pa.record_batch(
            {"id": ids[link_counts > 0], "links": link_counts[link_counts > 0]}
        )

    def _cosines(
        self, left: pa.RecordBatch | pa.Table, right: pa.RecordBatch
    ) -> np.ndarray:
        """Return the pairwise cosine similarities of two sets of points, with -inf where the labels differ."""
        labels = (
            pc.index_in(side["label"], left["label"].unique()).fill_null(-1).to_numpy()
            for side in (left, right)
        )
        cosines = (
            l2_normalize(left["vector"], self.width)
            @ l2_normalize(right["vector"], self.width).T
        )
        return np.where(np.equal.outer(*labels), cosines, -np.inf)

    def _offers(
        self,
        ids: np.ndarray,
        other_ids: np.ndarray,
        cosines: np.ndarray,
        score_cutoff=-np.inf,
    ) -> list[np.ndarray]:
        """Return `CANDIDATE_SCHEMA` columns pairing each id with the `other_ids` that could enter its list."""
        scores = np.where(ids[:, None] == other_ids, -np.inf, cosines)
        rows, columns = np.nonzero(scores >= self.threshold)
        hashes = (ids[rows] * HASH_MULTIPLIER + other_ids[columns]) * HASH_MULTIPLIER
        scores[rows, columns] = (
            LINK_SCORE
            + (((hashes ^ (hashes >> 32)) * HASH_MULTIPLIER >> 32) & 0xFFFFFFFF) / 2**32
        )
        sorted_scores = np.sort(scores, axis=1)
        min_k, max_k = (
            min(n, len(other_ids))
            for n in (self.settings.neighbours, self.settings.max_neighbours)
        )
        min_score = np.maximum(
            np.minimum(sorted_scores[:, -min_k], LINK_SCORE), sorted_scores[:, -max_k]
        )
        rows, columns = np.nonzero(
            (scores >= min_score[:, None]) & (scores > score_cutoff)
        )
        return [ids[rows], other_ids[columns], scores[rows, columns]]

    def _best(self, candidates: list[list[np.ndarray]]) -> pa.Table:
        """Deduplicate a block's candidates and keep the best per id, up to a capacity based on its link count."""
        ids, other_ids, scores = map(np.concatenate, zip(*candidates, strict=True))
        order = np.lexsort((other_ids, ids))
        order = np.delete(
            order,
            np.flatnonzero(
                (np.diff(ids[order]) == 0) & (np.diff(other_ids[order]) == 0)
            ),
        )
        order = order[np.lexsort((-scores[order], ids[order]))]
        group_start = ids[order].searchsorted(ids[order])
        link_counts = np.bincount(group_start, scores[order] >= LINK_SCORE)[group_start]
        capacity = np.clip(
            2 * link_counts, self.settings.neighbours, self.settings.max_neighbours
        )
        selected = order[np.arange(len(order)) - group_start < capacity]
        return pa.table(
            {
                "id": ids[selected],
                "other": other_ids[selected],
                "merit": scores[selected],
            }
        )


def _sort_by_slot(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a block's slot lists (`seats`) and return the row indices and slots, in ascending slot order."""
    slot_lists = block["seats"].combine_chunks()
    slots = slot_lists.flatten().to_numpy()
    order = slots.argsort(kind="stable")
    return (
        np.arange(len(block)).repeat(slot_lists.value_lengths().to_numpy())[order],
        slots[order],
    )
