"""Tables maintained incrementally with upserts instead of full rebuilds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkline.functions.calendar import season_year
from rinkline.functions.sides import POINTS_SQL, WON_SQL, side_column_names
from rinkline.operators.form import compute_form_asof, recent_winrate
from rinkline.operators.games import unpivot_sides, pair_key_columns
from rinkline.operators.schedule import listed_fixtures, merge_fixtures
from rinkline.operators.sequence import in_order
from rinkline.operators.skew import apply_by_group_size, lookup
from rinkline.operators.standings import (
    aggregate_daily_results,
    compute_season_record_asof,
)
from rinkline.operators.travel import (
    get_team_locations,
    rest_days,
    build_travel_features,
)
from rinkline.sources.keyed_table import KeyedTable
from rinkline.sources.schemas import GAME_ORDER, PAIR_KEY
from rinkline.sources.storage import stage, write_table

FORM_KEY = ("game_id", "side")
FORM_VALUE_COLUMNS = ("days_since_last_trip", "winrate", "season_points")


def fixture_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the `fixtures` table, with one row per scheduled game id."""
    return KeyedTable(spark, f"{folder}/fixtures", ["game_id"])


def upsert_fixtures(table: KeyedTable, schedules: DataFrame) -> None:
    """Upsert a batch of parsed schedules. Idempotent and independent of batch order."""
    fixtures_df = listed_fixtures(schedules)
    table.upsert(
        merge_fixtures(table.read_or_empty(fixtures_df).unionByName(fixtures_df))
    )


def form_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the `team_form` table: one row per game and side, with pre-game rest days, win rate and points."""
    return KeyedTable(
        spark, f"{folder}/team_form", ["team", *FORM_KEY], spread_by=["team"]
    )


def upsert_form(table: KeyedTable, played: DataFrame) -> None:
    """Upsert new or late-arriving games and update the subsequent rows of the affected teams.

    Only affected teams are recomputed, and only changed rows are written, with `action` set to 'inserted' or
    'updated'. Rows from the initial load are marked 'unchanged'.
    """
    incoming_df = stage(
        unpivot_sides(
            played, *GAME_ORDER, "total_goals", won=WON_SQL, points=POINTS_SQL
        ),
        "arrived",
    )
    # A correction can reassign a game to another team, which also changes the previous team's rows. Indexing every
    # team ever associated with a game avoids a full scan. The index is written first, as extra entries are harmless.
    index = KeyedTable(
        table.spark, f"{table.folder}_index", ["game_id", "team"], spread_by=["game_id"]
    )
    index.upsert(incoming_df.select(*index.keys))
    if not table.next_version():
        table.upsert(
            _add_form_features(incoming_df).withColumn("action", F.lit("unchanged"))
        )
        return

    affected_teams = (
        index.read(incoming_df)
        .join(incoming_df, "game_id", "left_semi")
        .select("team")
        .distinct()
    )
    existing_df = stage(
        lookup(table.read(affected_teams), affected_teams, ["team"], "left_semi"),
        "affected",
    )
    sides = stage(
        existing_df.join(incoming_df, list(FORM_KEY), "left_anti")
        .select(*incoming_df.columns)
        .union(incoming_df),
        "sides",
    )

    row_struct = F.struct(*incoming_df.columns, *FORM_VALUE_COLUMNS)
    joined_df = _add_form_features(sides).join(
        existing_df.select(*FORM_KEY, row_struct.alias("before")),
        list(FORM_KEY),
        "left",
    )
    action = F.when(F.isnull("before"), "inserted").when(
        F.col("before") != row_struct, "updated"
    )
    changed_df = (
        joined_df.withColumn("action", action)
        .filter("action IS NOT NULL")
        .drop("before")
    )
    table.upsert(
        changed_df, removed=existing_df.join(sides, list(table.keys), "left_anti")
    )


def _add_form_features(sides: DataFrame) -> DataFrame:
    return apply_by_group_size(
        sides, ["team"], _compute_form_single_task, _compute_form_by_day
    ).select(*sides.columns, *FORM_VALUE_COLUMNS)


def _compute_form_single_task(sides: DataFrame) -> DataFrame:
    team_window = Window.partitionBy("team").orderBy(*GAME_ORDER)
    df = sides.withColumns(
        {
            FORM_VALUE_COLUMNS[0]: rest_days(team_window),
            "winrate": recent_winrate(F.col("won"), team_window),
        }
    )
    day_window = Window.partitionBy("team", "game_date").orderBy("game_id")
    df = df.withColumn("winrate", F.first("winrate").over(day_window))
    season_window = Window.partitionBy("team", season_year("game_date")).orderBy(
        F.unix_date("game_date")
    )
    points = F.sum("points").over(
        season_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn("season_points", F.zeroifnull(points))


def _compute_form_by_day(sides: DataFrame) -> DataFrame:
    join_keys = ["team", "game_date"]
    rest_days_df = in_order(
        sides,
        ["team"],
        lambda df, window: df.withColumn(FORM_VALUE_COLUMNS[0], rest_days(window)),
        1,
    )
    points_df = compute_season_record_asof(aggregate_daily_results(sides)).select(
        *join_keys, F.col("points").alias("season_points")
    )
    return lookup(
        rest_days_df, compute_form_asof(sides).join(points_df, join_keys), join_keys
    ).select(*sides.columns, *FORM_VALUE_COLUMNS)


def history_fingerprints(played: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each pair's `fingerprint` of game dates and home/away teams, and a `digest` of its other travel inputs.

    Both are based on sums of row hashes, so they ignore row order, count duplicates and allow map-side aggregation.
    """

    def hash_sum_sql(*exprs: str) -> str:
        return f"sum(cast(xxhash64({', '.join(exprs)}) AS decimal(28, 0)))"

    fixture_cols = ("game_date", *side_column_names("team"))
    pairs_df = played.groupBy(*PAIR_KEY).agg(
        F.expr(
            f"md5(concat_ws(':', count(*), {hash_sum_sql('1', *fixture_cols)}, {hash_sum_sql('2', *fixture_cols)})) AS fingerprint"
        ),
        F.expr(f"{hash_sum_sql('game_id', *fixture_cols)} AS digest"),
    )
    for team_col in PAIR_KEY:
        pairs_df = lookup(
            pairs_df,
            get_team_locations(teams).withColumnRenamed("team", team_col),
            [team_col],
        )
        pairs_df = pairs_df.select(
            *PAIR_KEY, "fingerprint", F.xxhash64("digest", "lat", "lon").alias("digest")
        )
    return pairs_df


@dataclass(frozen=True)
class TravelCache:
    """Cache of per-pair travel features, recomputed only when a pair's history changes.

    A refresh writes the changed pairs' rows to a new `run` partition, then commits an index that maps each pair to
    its partition. Readers see the previous snapshot until that commit.
    """

    spark: SparkSession
    folder: str

    @property
    def index(self) -> KeyedTable:
        """Index table with each pair's fingerprint, `run` partition and `action` from the last refresh."""
        return KeyedTable(self.spark, f"{self.folder}/travel_index", PAIR_KEY)

    def refresh(self, played: DataFrame, teams: DataFrame) -> None:
        """Sync the cache with `played`, recomputing only new and changed pairs."""
        run_id = self.index.next_version()
        games = stage(
            played.select(*PAIR_KEY, *GAME_ORDER, *side_column_names("team")),
            "meetings",
        )
        current_df = history_fingerprints(games, teams)
        hashes = F.struct("fingerprint", "digest")
        cached_df = self.index.read_or_empty(current_df.withColumn("run", F.lit(0)))
        cached_df = cached_df.select(*PAIR_KEY, hashes.alias("cached"), "run")
        is_unchanged = F.col("cached") == hashes
        index_df = current_df.join(cached_df, list(PAIR_KEY), "left").withColumns(
            {
                "action": F.when(is_unchanged, "reused")
                .when(F.isnull("cached"), "added")
                .otherwise("recomputed"),
                "run": F.when(is_unchanged, F.col("run")).otherwise(run_id),
            }
        )
        index_df = stage(index_df.drop("cached"), "travel-index")
        stale_games = lookup(
            games, index_df.filter("action <> 'reused'"), PAIR_KEY, "left_semi"
        )
        write_table(
            build_travel_features(stale_games, teams, PAIR_KEY).withColumns(
                pair_key_columns()
            ),
            self.folder,
            f"travel_rows/run={run_id}",
        )
        self.index.replace(index_df)

    def read(self) -> DataFrame:
        """Return the cached travel features for every game, with its pair's `fingerprint` and `action`."""
        index_df = self.index.read()
        base_path = f"{self.folder}/travel_rows"
        active_run_ids = {
            run_id for (run_id,) in index_df.select("run").distinct().collect()
        } | {self.index.next_version() - 1}
        features_df = self.spark.read.option("basePath", base_path).parquet(
            *(f"{base_path}/run={run_id}" for run_id in active_run_ids)
        )
        return lookup(features_df, index_df, [*PAIR_KEY, "run"], "inner").drop(
            "run", "digest"
        )
