"""Streaming tables updated from incoming files. Results can arrive a year late, so none of them uses a watermark.

Distinct counts and latest versions are streaming aggregations in Spark's state store. Anything that depends on the
teams or on game order is merged with the stored table per micro-batch instead. A stateful plan would send all games
for a hot team key to one task, whereas a batch plan splits skewed joins and prunes games before the shuffle.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rinkline.dataset import Dataset
from rinkline.functions.geodesy import distance_km
from rinkline.functions.kalman import final_levels
from rinkline.functions.numeric import nearest_integer
from rinkline.functions.sides import side_column_names
from rinkline.operators.games import (
    unpivot_sides,
    filter_known_games,
    filter_played_games,
)
from rinkline.operators.odds import MATCH_KEY, build_line_snapshots, merge_movements
from rinkline.operators.pregame import game_contexts
from rinkline.operators.roster import scratch_counts
from rinkline.operators.sequence import get_latest_games
from rinkline.operators.skew import lookup
from rinkline.operators.standings import (
    SEASON_SUM_COLUMNS,
    season_records,
    rank_season_standings,
)
from rinkline.operators.travel import (
    FATIGUE_DECAY,
    FATIGUE_LOOKBACK,
    get_team_locations,
    rest_days,
    trip_fatigue,
)
from rinkline.operators.trend import TREND_LOOKBACK
from rinkline.sources.documents import read_game_documents, read_odds
from rinkline.sources.keyed_table import KeyedTable
from rinkline.sources.schemas import GAME_ORDER, PAIR_KEY
from rinkline.streaming.sinks import start_upsert_stream


@dataclass(frozen=True)
class LiveTable(ABC):
    """Base class for a table stored at `folder`/`name` and updated incrementally from new files in `data`."""

    name: ClassVar[str]
    keys: ClassVar[Sequence[str]]

    data: Dataset
    folder: str

    @property
    def table(self) -> KeyedTable:
        """The underlying keyed table."""
        return KeyedTable(self.data.spark, f"{self.folder}/{self.name}", self.keys)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream. Without a trigger `interval`, it stops after processing all available data."""
        return start_upsert_stream(
            self.table, self.stream(), self.prepare, self.changes, interval
        )

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame that feeds the table."""

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Preprocess one micro-batch of `stream`."""
        return batch_df

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for one prepared micro-batch."""
        return batch_df

    def read(self) -> DataFrame:
        """Return the user-facing view of the table."""
        return self.table.read()

    def _with_stored(self, incoming_df: DataFrame) -> DataFrame:
        """Union `incoming_df`, which has one row per key, with the stored rows for the same keys."""
        if not self.table.next_version():
            return incoming_df
        return incoming_df.unionByName(
            self.table.read_or_empty(incoming_df).select(*incoming_df.columns)
        )


class LiveResults(LiveTable):
    """Base class for live tables derived from played games."""

    def stream(self) -> DataFrame:
        return self.data.stream("games").select(
            *GAME_ORDER, *side_column_names("team", "score")
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return filter_played_games(
            filter_known_games(batch_df, self.data.teams, self.data.aliases)
        )

    def _merged_tails(self, batch_df: DataFrame, tail_length: int) -> DataFrame:
        """Return each batch key's running count of `games` and its last `tail_length` games as `tail`, oldest first.

        A late-arriving game is inserted into the tail in order. A game older than the tail is only counted, as its
        weight in a decayed value is below double precision.
        """
        game_struct = F.struct(
            *GAME_ORDER,
            *(
                name
                for name in batch_df.columns
                if name not in (*self.keys, *GAME_ORDER)
            ),
        )
        tails_df = (
            get_latest_games(batch_df, self.keys, tail_length)
            .groupBy(*self.keys)
            .agg(F.collect_list(game_struct).alias("tail"))
        )
        incoming_df = (
            batch_df.groupBy(*self.keys)
            .agg(F.count("*").alias("games"))
            .join(tails_df, list(self.keys))
        )
        tail = F.reverse(
            F.slice(
                F.sort_array(F.flatten(F.collect_list("tail")), asc=False),
                1,
                tail_length,
            )
        )
        return (
            self._with_stored(incoming_df)
            .groupBy(*self.keys)
            .agg(F.sum("games").alias("games"), tail.alias("tail"))
        )


class ScratchCounts(LiveTable):
    """Number of scratched players per game and side. Duplicate reports are ignored."""

    name, keys = "scratch_counts", ("game_id",)

    def stream(self) -> DataFrame:
        return scratch_counts(self.data.stream("scratches"))


class GameContexts(LiveTable):
    """Pre-game context per game, emitted once all three documents arrive and updated to their latest versions."""

    name, keys = "game_contexts", ("game_id",)

    def stream(self) -> DataFrame:
        return game_contexts(read_game_documents(self.data.stream("game_docs")))


class SeasonTable(LiveResults):
    """Season record per team. Ranks are computed on read, since one result can reorder a whole league."""

    name, keys = "season_records", ("season", "team")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        partial_records_df = self._with_stored(season_records(batch_df))
        return partial_records_df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in SEASON_SUM_COLUMNS)
        )

    def read(self) -> DataFrame:
        return rank_season_standings(self.table.read(), self.data.teams)


class LineMovements(LiveTable):
    """Opening, latest, lowest and highest median line per match."""

    name, keys = "line_movements", MATCH_KEY

    def stream(self) -> DataFrame:
        return read_odds(self.data.stream("odds_docs"))

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return merge_movements(build_line_snapshots(batch_df, self.data.teams))

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return merge_movements(self._with_stored(batch_df))

    def read(self) -> DataFrame:
        line_exprs = (
            "opening.line AS opening_line",
            "latest.line AS latest_line",
            "low_line",
            "high_line",
        )
        return self.table.read().selectExpr(*self.keys, "snapshots", *line_exprs)


class PairForecasts(LiveResults):
    """Kalman-filtered trend of total goals and the resulting forecast per team pair."""

    name, keys = "pair_forecasts", PAIR_KEY

    def changes(self, batch_df: DataFrame) -> DataFrame:
        totals_df = batch_df.select(*PAIR_KEY, *GAME_ORDER, "total_goals")
        trend = final_levels(
            F.transform("tail.total_goals", lambda total: F.array(total))
        )[0]
        return self._merged_tails(totals_df, TREND_LOOKBACK + 1).withColumn(
            "trend", trend
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *PAIR_KEY,
            F.col("games").alias("meetings"),
            F.element_at("tail.game_date", -1).alias("last_date"),
            "trend",
            nearest_integer(F.col("trend")).alias("forecast"),
        )


class TeamFatigue(LiveResults):
    """Each team's latest venue and its travel fatigue as of that game."""

    name, keys = "team_fatigue", ("team",)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        with_location_df = lookup(
            batch_df,
            get_team_locations(self.data.teams).withColumnRenamed("team", "home_team"),
            ["home_team"],
        )
        stop_columns = (*GAME_ORDER, "home_team", "lat", "lon")
        stops_df = self._merged_tails(
            unpivot_sides(with_location_df, *stop_columns).drop("side"),
            FATIGUE_LOOKBACK + 1,
        )
        stops_df = stops_df.selectExpr(
            "team", "games", "size(tail) AS stops", "inline(tail)"
        )

        team_window = Window.partitionBy("team").orderBy(*GAME_ORDER)
        trips_df = stops_df.withColumns(
            {
                **{
                    f"from_{name}": F.coalesce(F.lag(name).over(team_window), name)
                    for name in ("lat", "lon")
                },
                "rest": rest_days(team_window),
                "age": F.col("stops") - F.row_number().over(team_window),
            }
        ).withColumn("distance", distance_km("from_lat", "from_lon", "lat", "lon"))
        fatigue = F.sum(
            F.pow(FATIGUE_DECAY, "age") * trip_fatigue(F.col("distance"), F.col("rest"))
        )
        tail = F.sort_array(F.collect_list(F.struct(*stop_columns)))
        return trips_df.groupBy("team", "games").agg(
            tail.alias("tail"), fatigue.alias("fatigue")
        )

    def read(self) -> DataFrame:
        last_game_exprs = (
            "last.game_id AS last_game_id",
            "last.game_date AS last_date",
            "last.home_team AS last_host",
        )
        teams_df = self.table.read().withColumn("last", F.element_at("tail", -1))
        return teams_df.selectExpr("team", "games", *last_game_exprs, "fatigue")


LIVE_TABLES = (
    ScratchCounts,
    GameContexts,
    SeasonTable,
    LineMovements,
    PairForecasts,
    TeamFatigue,
)
