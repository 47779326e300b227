"""Skew-tolerant window calculations over the ordered games of each team or pair."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rinkline.operators.skew import lookup, find_oversized_groups
from rinkline.session import get_block_rows, get_compute_partition_count
from rinkline.sources.schemas import GAME_ORDER
from rinkline.sources.storage import stage

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]

# Weights below this threshold are too small to affect a double-precision sum.
_NEGLIGIBLE_WEIGHT = 1e-17
_DECAY_PASSES = 3


def get_latest_games(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the latest `limit` games per group, with `recency` 1 for the most recent.

    Spark also applies the window limit in each map task, so skewed groups are reduced before the shuffle.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, GAME_ORDER))
    return rows.withColumn("recency", F.row_number().over(newest_first)).filter(
        F.col("recency") <= limit
    )


def in_order(
    rows: DataFrame,
    keys: Sequence[str],
    step: WindowStep | None = None,
    lookback: int = 0,
) -> DataFrame:
    """Add the per-group row number (`position`) and group size (`length`), then apply `step(rows, window)`.

    `step` may read at most `lookback` preceding rows. Groups too large for one task are detected by row count
    and split into blocks. Each block includes a copy of the rows just before it, so the result matches that
    of a single window. Pass only the required columns.
    """
    step = step or (lambda numbered, _: numbered)
    oversized_groups = stage(find_oversized_groups(rows, keys), "heavy-groups")
    if oversized_groups.isEmpty():
        return apply_in_single_window(rows, keys, step)
    rows = stage(rows, "unordered")
    small_group_results = apply_in_single_window(
        lookup(rows, oversized_groups, keys, "left_anti"), keys, step
    )
    return small_group_results.unionByName(
        apply_in_blocks(
            lookup(rows, oversized_groups, keys, "inner"), keys, step, lookback
        )
    )


def apply_in_single_window(
    rows: DataFrame,
    keys: Sequence[str],
    step: WindowStep | None = None,
    lookback: int = 0,
) -> DataFrame:
    """Variant of `in_order` for groups known to fit in one task. The whole group is available, so `lookback` is ignored."""
    step = step or (lambda numbered, _: numbered)
    window = Window.partitionBy(*keys).orderBy(*GAME_ORDER)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbering_columns = {
        "position": F.row_number().over(window).cast("bigint"),
        "length": F.count("*").over(unbounded_window),
    }
    return step(rows.withColumns(numbering_columns), window)


def apply_in_blocks(
    rows: DataFrame, keys: Sequence[str], step: WindowStep, lookback: int
) -> DataFrame:
    """Variant of `in_order` for oversized groups. Rows must already have their group size in `length`."""
    spark = rows.sparkSession
    blocks = _build_overlapping_blocks(
        _number_rows_by_range(rows, keys), get_block_rows(spark), lookback
    )
    # Repartition explicitly: rows with the same key compress so well that AQE would coalesce the blocks again.
    blocks = blocks.repartition(get_compute_partition_count(spark), *keys, "_block")
    window = Window.partitionBy(*keys, "_block").orderBy("position")
    return step(blocks, window).filter("NOT _is_copy").drop("_block", "_is_copy")


def with_row_numbers(
    rows: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `position` ordered by `order_by`, globally or per group, without moving all rows to one task."""
    return _number_rows_by_range(rows, keys, order_by)


def _number_rows_by_range(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = GAME_ORDER
) -> DataFrame:
    """Range-partition and sort the rows, number them per partition, and offset by the preceding partitions' row counts."""
    sort_columns = [*keys, *(name for name in order_by if name not in keys)]
    partitioned = rows.repartitionByRange(
        get_compute_partition_count(rows.sparkSession), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    # Range boundaries are sampled, so materialize the result to give both downstream branches the same partitioning.
    id_columns = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    partitioned = stage(partitioned.withColumns(id_columns), "sorted-ranges")
    range_sizes = partitioned.groupBy(*keys, "_range").agg(
        F.count("*").alias("size"), F.min("_row").alias("first_row")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("size")
    offsets = range_sizes.select(
        *keys, "_range", (preceding_count + 1 - F.col("first_row")).alias("_shift")
    )
    numbered = lookup(partitioned, offsets, [*keys, "_range"]).withColumn(
        "position", F.col("_row") + F.col("_shift")
    )
    return numbered.drop("_range", "_row", "_shift")


def _build_overlapping_blocks(
    numbered: DataFrame, block_size: int, lookback: int
) -> DataFrame:
    primary_block = F.expr(f"(position - 1) DIV {block_size}")
    last_dependent_block = F.expr(
        f"(least(position + {lookback}, length) - 1) DIV {block_size}"
    )
    replicated = numbered.withColumn(
        "_block", F.explode(F.sequence(primary_block, last_dependent_block))
    )
    return replicated.withColumn("_is_copy", F.col("_block") != primary_block)


def with_running_totals(
    numbered: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Add inclusive running totals of `values` by `position`, summing within blocks and adding preceding block totals."""
    block_keys = [*keys, "_block"]
    rows = numbered.withColumns(
        {
            **values,
            "_block": F.expr(f"position DIV {get_block_rows(numbered.sparkSession)}"),
        }
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sums = rows.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    block_offsets = block_sums.select(
        *block_keys,
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in values
        ),
    )

    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = rows.withColumns({name: F.sum(name).over(running_window) for name in values})
    rows = lookup(rows, block_offsets.filter("_block > 0"), block_keys)
    totals = {
        name: F.expr(f"coalesce({name}, 0) + coalesce(_carried_{name}, 0)")
        for name in values
    }
    return rows.withColumns(totals).select(*numbered.columns, *values)


def decay_lookback(decay: float) -> int:
    """Return the number of preceding rows `with_decayed_sums` reads. Older rows have weights below double precision."""
    return _lags_per_pass(decay) ** _DECAY_PASSES - 1


def _lags_per_pass(decay: float) -> int:
    return math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay) ** (1 / _DECAY_PASSES))


def with_decayed_sums(
    rows: DataFrame, window: WindowSpec, **decays: float
) -> DataFrame:
    """Replace each named column with its decayed sum, `sum[t] = decay * sum[t - 1] + value[t]`, using only lags.

    The first pass sums r consecutive values, the next combines r of those partial sums at a stride of r, and so on.
    Three passes over the same sorted rows therefore cover r**3 rows with 3 * (r - 1) lags.
    """

    def extend_decayed_sum(name: str, pass_index: int) -> Column:
        lag_count = _lags_per_pass(decays[name])
        offsets = range(
            lag_count**pass_index, lag_count ** (pass_index + 1), lag_count**pass_index
        )
        return sum(
            (
                F.lag(name, offset, 0.0).over(window) * decays[name] ** offset
                for offset in offsets
            ),
            F.col(name),
        )

    for pass_index in range(_DECAY_PASSES):
        rows = rows.withColumns(
            {name: extend_decayed_sum(name, pass_index) for name in decays}
        )
    return rows
