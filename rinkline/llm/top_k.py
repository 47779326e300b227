"""Exact top-k maximum inner product search using a dual-tree traversal of cover trees.

Queries and data are indexed together: a shared epsilon-net of centres forms the top level of both trees. Each cell is
split into size-bounded blocks by distance from its centre, and each block gets its own cover tree. Spark runs the top
levels of the traversal:

1. Each query block searches its most promising data block, giving every query a lower bound on its kth score.
2. Cells are pruned if their covering radii show they cannot reach the query block's minimum kth score. The remaining
   cells are joined with their blocks, and blocks too close to the cell's centre are pruned in turn.
3. Tasks traverse the trees of the remaining block pairs with the same pruning rule, and the results are merged. Each
   task holds a stripe (a group of data blocks), so a query block is shuffled once per stripe and returns at most k
   rows per query from it.

Pruning efficiency depends on the data. Most pairs are skipped for clustered vectors, but few are skipped for uniformly
distributed high-dimensional vectors, as with any exact method.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkline.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    list_array,
    lengths_to_offsets,
    split_batches_by_rows,
)
from rinkline.llm.cover_tree import (
    CoverTree,
    DualTreeSearch,
    build_epsilon_net,
    inner_product_upper_bound,
)
from rinkline.llm.selecting import deterministic_sample
from rinkline.llm.vectors import is_finite, to_padded_matrix, deduplicate_vectors
from rinkline.operators.sequence import with_row_numbers
from rinkline.session import get_compute_partition_count
from rinkline.sources.storage import create_local_dataframe, stage

BLOCKS_PER_CELL = 4
SAMPLES_PER_CELL = 8
MATMUL_BATCH_ROWS = 512
# Approximate maximum number of vector components per stripe, at eight bytes each.
STRIPE_VALUES = 1 << 24
TREE_SCHEMA = (
    "is_query boolean, block long, cell long, reach double, favourite long, tree binary"
)
LOWER_BOUNDS_SCHEMA = """query_block long, floors array<long>, worst double, query_norm double, query_radius double,
    cells array<struct<cell long, product double, norm double, first_block long, last_block long>>"""


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component to floor(scale * x). Return null if the vector is null or has a null or non-finite value."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    block_rows: int = 4096,
    max_cells: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` rows of `data` with the highest inner product for each row of `queries`.

    Vectors must contain integers; see `quantize`. The output columns are `query_id`, `rank` (1-based), `vec_id` and
    `score`. Ties are broken by the smaller id, and a query never matches its own id. Rows with a null id, vector or
    component are dropped, and rows are deduplicated by id. Shorter vectors are zero-padded. Scores saturate at the
    limits of a long. The result is empty if either input is empty.

    The top level has up to `max_cells` centres, chosen from a sample of eight times as many rows. Sampling only
    affects partitioning: every row is indexed and the result is exact.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    vector = F.col(vector_column).cast("array<long>")
    inputs = (
        deduplicate_vectors(df, id_column, vector=vector).filter(is_finite("vector"))
        for df in (queries, data)
    )
    index = JointIndex.over(*inputs, k, block_rows, max_cells)
    if index is None:
        return create_local_dataframe(
            data.sparkSession, [], "query_id long, rank int, vec_id long, score long"
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        index.search()
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


@dataclass(frozen=True)
class CellIndex:
    """Top level of the data tree. Blocks within a cell are numbered by increasing distance from its centre."""

    numbers: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    block_offsets: np.ndarray

    def favourite(self, centre: np.ndarray, k: int) -> int:
        """Return the outermost block of the highest-scoring cell, preferring cells large enough for a kth score."""
        best_cell = np.lexsort((self.centres @ centre, self.sizes > k))[-1]
        return int(self.block_offsets[best_cell + 1]) - 1

    def within_reach(
        self, centre: np.ndarray, radius: float, min_score: float
    ) -> pa.StructArray:
        """Return the cells in which a query within `radius` of `centre` could score at least `min_score`."""
        products = self.centres @ centre
        norms = np.linalg.norm(self.centres, axis=1)
        columns = [
            self.numbers,
            products,
            norms,
            self.block_offsets[:-1],
            self.block_offsets[1:] - 1,
        ]
        cells = pa.StructArray.from_arrays(
            columns, ["cell", "product", "norm", "first_block", "last_block"]
        )
        return cells.filter(
            inner_product_upper_bound(
                products, np.linalg.norm(centre), radius, norms, self.radii
            )
            >= min_score
        )


@dataclass(frozen=True)
class JointIndex:
    """One `TREE_SCHEMA` row per query or data block, plus the data's `CellIndex`, which is small enough to broadcast."""

    trees: DataFrame
    cells: Broadcast
    k: int
    blocks_per_stripe: int

    @classmethod
    def over(
        cls,
        queries: DataFrame,
        data: DataFrame,
        k: int,
        block_rows: int,
        max_cells: int,
    ) -> "JointIndex | None":
        """Build an index over two DataFrames with `id` and `vector` columns. Return None if either is empty."""
        spark = data.sparkSession
        query_points = queries.selectExpr("id", "vector", "true AS is_query")
        points = stage(
            query_points.union(data.selectExpr("id", "vector", "false AS is_query")),
            "vectors",
        )
        max_dim = F.greatest(F.max(F.size("vector")), F.lit(1))
        n_points, n_queries, dim = points.agg(
            F.count("*"), F.count_if("is_query"), max_dim
        ).first()
        if n_queries in (0, n_points):
            return None
        n_cells = min(math.ceil(n_points / (BLOCKS_PER_CELL * block_rows)), max_cells)
        sample = deterministic_sample(
            points, "id", SAMPLES_PER_CELL * n_cells, seed=0
        ).toArrow()
        sample = to_padded_matrix(sample["vector"], dim).astype(float)
        centres = spark.sparkContext.broadcast(
            sample[build_epsilon_net(sample, 0, n_cells)[0]]
        )
        assigned = points.mapInArrow(
            partial(_assign_cells, centres),
            f"{points.schema.toDDL()}, cell long, distance double",
        )
        assigned = stage(assigned, "placed")

        cell_stats = assigned.groupBy("is_query", "cell").agg(
            F.count("*").alias("size"), F.max("distance").alias("radius")
        )
        cell_stats = cell_stats.toArrow().sort_by(
            [("is_query", "ascending"), ("cell", "ascending")]
        )
        is_query, cell_ids, sizes, radii = (
            column.to_numpy() for column in cell_stats.columns
        )
        block_counts = -(-sizes // block_rows)
        n_data = np.count_nonzero(~is_query)
        offsets = lengths_to_offsets(block_counts)
        cells = CellIndex(
            cell_ids[:n_data],
            centres.value[cell_ids[:n_data]],
            radii[:n_data],
            sizes[:n_data],
            offsets[: n_data + 1],
        )
        cells = spark.sparkContext.broadcast(cells)

        cell_stats = cell_stats.append_column("parts", [block_counts]).append_column(
            "first_block", [offsets[:-1]]
        )
        blocks = with_row_numbers(assigned, ["distance", "id"], ["is_query", "cell"])
        blocks = blocks.join(
            F.broadcast(spark.createDataFrame(cell_stats)), ["is_query", "cell"]
        )
        blocks = blocks.selectExpr(
            *assigned.columns, "first_block + (position - 1) * parts div size AS block"
        )
        trees = blocks.repartition(get_compute_partition_count(spark), "block").groupBy(
            "block"
        )
        trees = trees.applyInArrow(
            lambda block: _build_block_tree(block, dim, cells.value, k), TREE_SCHEMA
        )
        stripe_size = min(
            int(offsets[n_data]) // get_compute_partition_count(spark),
            STRIPE_VALUES // (block_rows * dim),
        )
        return cls(
            stage(trees, "trees", LARGE_ROW_PARQUET_OPTIONS),
            cells,
            k,
            max(stripe_size, 1),
        )

    def first_floors(self) -> DataFrame:
        """Return one `LOWER_BOUNDS_SCHEMA` row per query block, with its initial kth scores and unpruned cells."""
        # All queries may start from the same data block, so give each query block its own stripe to avoid skew.
        query_blocks = self.trees.filter("is_query")
        pairs = query_blocks.selectExpr(
            "block AS stripe",
            "block AS query_block",
            "favourite AS block",
            "0D AS product",
        )
        stripes = _build_stripes(
            pairs,
            self._query_trees(),
            pairs.join(self._data_trees().hint("merge"), "block"),
        )
        return stage(
            stripes.mapInArrow(
                partial(_compute_initial_bounds, self.k, self.cells),
                LOWER_BOUNDS_SCHEMA,
            ),
            "floors",
        )

    def open_pairs(self, lower_bounds: DataFrame) -> DataFrame:
        """Return the block pairs that `lower_bounds` cannot prune. Large cells are joined per stripe."""
        stripes = F.explode(
            F.sequence(self._stripe("first_block"), self._stripe("last_block"))
        )
        cells = lower_bounds.select(
            "query_block", "worst", "query_norm", "query_radius", F.inline("cells")
        )
        blocks = self._data_trees().select(
            self._stripe("block").alias("stripe"), "cell", "block", "reach"
        )
        pairs = cells.withColumn("stripe", stripes).join(blocks, ["stripe", "cell"])
        upper_bound = inner_product_upper_bound(
            *map(F.col, ("product", "query_norm", "query_radius", "norm", "reach"))
        )
        return pairs.filter(upper_bound >= F.col("worst")).select(
            "stripe", "query_block", "block", "product"
        )

    def search(self) -> DataFrame:
        """Return each query's top-k candidates from every stripe it searches."""
        lower_bounds = self.first_floors()
        query_trees = self._query_trees().join(
            lower_bounds.select("query_block", "floors").hint("merge"), "query_block"
        )
        data_trees = self._data_trees().withColumn("stripe", self._stripe("block"))
        stripes = _build_stripes(self.open_pairs(lower_bounds), query_trees, data_trees)
        return stripes.mapInArrow(
            partial(_search_stripes, self.k), "query_id long, vec_id long, score long"
        )

    def _query_trees(self) -> DataFrame:
        return self.trees.filter("is_query").selectExpr(
            "block AS query_block", "tree AS query_tree"
        )

    def _data_trees(self) -> DataFrame:
        return self.trees.filter("NOT is_query")

    def _stripe(self, block_column: str) -> Column:
        return F.expr(f"{block_column} div {self.blocks_per_stripe}")


def _build_stripes(
    pairs: DataFrame, query_trees: DataFrame, data_trees: DataFrame
) -> DataFrame:
    """Partition trees by stripe, sorting data trees before query trees.

    Each query tree row lists the `blocks` to search, most promising first.
    """
    blocks = F.sort_array(F.collect_list(F.struct("product", "block")), asc=False)[
        "block"
    ]
    query_rows = pairs.groupBy("stripe", "query_block").agg(blocks.alias("blocks"))
    query_rows = query_rows.join(query_trees.hint("merge"), "query_block")
    stripes = data_trees.select("stripe", "block", "tree").unionByName(
        query_rows, allowMissingColumns=True
    )
    stripes = stripes.repartition(
        get_compute_partition_count(pairs.sparkSession), "stripe"
    )
    return stripes.sortWithinPartitions("stripe", F.asc_nulls_first("query_block"))


def _assign_cells(
    centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    half_squared_norms = (centres.value**2).sum(axis=1) / 2
    for batch in split_batches_by_rows(batches, MATMUL_BATCH_ROWS):
        points = to_padded_matrix(batch["vector"], centres.value.shape[1]).astype(float)
        nearest = (points @ centres.value.T - half_squared_norms).argmax(axis=1)
        distances = np.linalg.norm(points - centres.value[nearest], axis=1)
        yield batch.append_column("cell", pa.array(nearest)).append_column(
            "distance", pa.array(distances)
        )


def _build_block_tree(block: pa.Table, dim: int, cells: CellIndex, k: int) -> pa.Table:
    tree = CoverTree.over(
        block["id"].to_numpy(), to_padded_matrix(block["vector"], dim)
    )
    return pa.table(
        {
            **{name: block[name][:1] for name in ("is_query", "block", "cell")},
            "reach": [block["distance"].to_numpy().max()],
            "favourite": [cells.favourite(tree.centres()[0], k)],
            "tree": [tree.to_bytes()],
        }
    )


def _iter_searches(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, DualTreeSearch]]:
    current_stripe, data_trees = None, {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["stripe"] != current_stripe:
            current_stripe, data_trees = row["stripe"], {}
        if row["query_block"] is None:
            data_trees[row["block"]] = CoverTree.from_bytes(row["tree"])
        else:
            query_tree = CoverTree.from_bytes(row["query_tree"])
            lower_bounds = row.get("floors")
            candidate_trees = (data_trees[block] for block in row["blocks"])
            yield row["query_block"], DualTreeSearch(
                query_tree,
                candidate_trees,
                k,
                np.array(lower_bounds) if lower_bounds else None,
            )


def _compute_initial_bounds(
    k: int, cells: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for query_block, search in _iter_searches(k, batches):
        centre = search.query_centres[0]
        radius = search.queries.radii[0]
        min_score = search.worst(0)
        candidate_cells = cells.value.within_reach(centre, radius, min_score)
        yield pa.record_batch(
            {
                "query_block": [query_block],
                "floors": [search.floors().tolist()],
                "worst": [min_score],
                "query_norm": [np.linalg.norm(centre)],
                "query_radius": [radius],
                "cells": list_array(
                    lengths_to_offsets([len(candidate_cells)]), candidate_cells
                ),
            }
        )


def _search_stripes(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, search in _iter_searches(k, batches):
        yield pa.record_batch(list(search.results()), ["query_id", "vec_id", "score"])
