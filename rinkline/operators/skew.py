"""Joins and group aggregations that tolerate skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkline.session import (
    get_compute_partition_count,
    get_max_broadcast_bytes,
    get_max_group_rows,
)
from rinkline.sources.schemas import SIDES
from rinkline.sources.storage import stage

MAX_SALTS = 4096


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a lookup `table` with few rows per key.

    Spark broadcasts the table if it is small. Otherwise adaptive query execution (AQE) splits skewed partitions, but
    only if both sides come directly from a shuffle and nothing downstream relies on the join's partitioning. That
    fails for a table just aggregated by the same keys. Adding a hash of the keys as an extra join key forces dedicated
    shuffles and provides a cheap leading sort key. Hashes do not compress, so only two bytes are used.
    """
    dtypes = dict(rows.dtypes)
    key_hash = F.expr(
        f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)}) & 65535"
    )
    hashed_rows, hashed_table = (
        df.withColumn("_key_hash", key_hash) for df in (rows, table)
    )
    return hashed_rows.join(hashed_table, ["_key_hash", *keys], how).drop("_key_hash")


def join_both_sides(
    games: DataFrame,
    table: DataFrame,
    key: str = "team",
    shared: Sequence[str] = (),
    join: Callable = lookup,
) -> DataFrame:
    """Join `table` twice, on `home_<key>` and `away_<key>`. All its columns except the `shared` join keys get a side prefix."""
    columns = table.columns
    for side in SIDES:
        prefixed = table.toDF(
            *(name if name in shared else f"{side}_{name}" for name in columns)
        )
        games = join(games, prefixed, [*shared, f"{side}_{key}"])
    return games


def join_group_aggregate(
    rows: DataFrame,
    output_column: str,
    source: DataFrame,
    keys: Sequence[str],
    agg_expr: Column,
) -> DataFrame:
    """Aggregate `source` by `keys` and join the result to `rows`. Unlike a window, this never moves a group to one task."""
    return lookup(rows, source.groupBy(*keys).agg(agg_expr.alias(output_column)), keys)


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    salt_count = min(4 * get_compute_partition_count(rows.sparkSession), MAX_SALTS)
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(salt_count)).cast("int")
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Like `lookup`, but salt the join keys with a hash of `spread_by` instead of relying on the planner to detect skew.

    Each table row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    salted = _with_salt(rows, spread_by)
    replicated_table = table.join(salted.select(*keys, "_salt").distinct(), list(keys))
    return salted.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(*tables: DataFrame) -> bool:
    """Return whether these projections of input tables together fit the broadcast limit, estimated from file sizes."""
    sizes = (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        for table in tables
    )
    return sum(int(str(size)) for size in sizes) <= get_max_broadcast_bytes(
        tables[0].sparkSession
    )


def semi_join_keys(rows: DataFrame, key_table: DataFrame) -> DataFrame:
    """Semi-join `rows` on all columns of `key_table`. If the distinct keys can be broadcast, `rows` is not shuffled."""
    key_table = stage(key_table.distinct(), "wanted-keys")
    if fits_broadcast(key_table):
        return rows.join(F.broadcast(key_table), key_table.columns, "left_semi")
    return lookup(rows, key_table, key_table.columns, "left_semi")


def team_lookup(games: DataFrame, teams: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join `teams` to `games`, using a broadcast join if `teams` is small enough and a salted join otherwise."""
    if fits_broadcast(teams):
        return games.join(F.broadcast(teams), list(keys), "left")
    return salted_lookup(games, teams, keys, "game_id")


def with_salted_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **values: Column
) -> DataFrame:
    """Add group aggregates to each row, salting by `spread_by` to distribute skewed groups. Keys must not be null."""
    salted = _with_salt(rows, spread_by)
    agg_exprs = (value.alias(name) for name, value in values.items())
    aggregates = salted.groupBy(*keys).agg(
        *agg_exprs, F.collect_set("_salt").alias("_salt")
    )
    return salted.join(
        aggregates.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Return the keys and row count (`length`) of groups that exceed the per-task limit or `max_rows`."""
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("length"))
    task_limit = get_max_group_rows(rows.sparkSession)
    return group_sizes.filter(F.col("length") > min(task_limit, max_rows or task_limit))


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    small_group_fn: Callable,
    oversized_group_fn: Callable,
    max_rows: int | None = None,
) -> DataFrame:
    """Apply `small_group_fn` to groups that fit in one task and `oversized_group_fn` to the rest. Keys must not be null.

    Both functions must produce the same result. The first may use windows, which need one shuffle where joins need several.
    """
    oversized_groups = stage(
        find_oversized_groups(rows, keys, max_rows), "heavy-groups"
    )
    if oversized_groups.isEmpty():
        return small_group_fn(rows)
    return small_group_fn(
        lookup(rows, oversized_groups, keys, "left_anti")
    ).unionByName(oversized_group_fn(lookup(rows, oversized_groups, keys, "left_semi")))


def with_ranks(
    rows: DataFrame,
    score_column: str,
    partition_keys: Mapping[str, Sequence[str]],
    has_oversized_groups: bool,
) -> DataFrame:
    """Add a descending rank of `score_column` for each entry in `partition_keys`. Ties share the best rank.

    If `has_oversized_groups` is set, rows are counted per score so that only the distinct scores are sorted.
    """
    windows = {
        name: Window.partitionBy(*keys).orderBy(F.desc(score_column))
        for name, keys in partition_keys.items()
    }
    if not has_oversized_groups:
        return rows.withColumns(
            {name: F.rank().over(window) for name, window in windows.items()}
        )
    ranked = rows = stage(rows, "unranked")
    for name, keys in partition_keys.items():
        rank = F.sum("count").over(windows[name]) - F.col("count") + 1
        ranks = (
            rows.groupBy(*keys, score_column)
            .count()
            .select(*keys, score_column, rank.cast("int").alias(name))
        )
        ranked = lookup(ranked, ranks, [*keys, score_column])
    return ranked
