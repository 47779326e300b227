"""Cleaned views over the input tables, used as the starting point for jobs."""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkline.operators.climate import compute_temperature_normals
from rinkline.operators.games import (
    filter_known_games,
    filter_played_games,
    with_base_columns,
    with_load_status,
    join_remaining_columns,
)
from rinkline.operators.skew import lookup
from rinkline.session import (
    get_climate_end_year,
    get_loaded_documents_path,
    get_loaded_games_path,
)
from rinkline.sources.documents import read_game_documents, read_odds, read_schedules
from rinkline.sources.schemas import GAMES_SCHEMA
from rinkline.sources.tables import Tables

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Dataset(Tables):
    """Input tables and their cleaned views. Games are evaluated lazily; documents are parsed once, on first use."""

    first_date: dt.date | None = None
    results_before: dt.date | None = None

    def from_date(self, first_date: dt.date) -> "Dataset":
        """Return a copy that filters out schedules and odds dated before `first_date`, without parsing them."""
        return replace(self, first_date=first_date)

    def as_of(self, date: dt.date) -> "Dataset":
        """Return a point-in-time copy in which games on or after `date` do not count as played."""
        return replace(self, results_before=date)

    @cached_property
    def teams(self) -> DataFrame:
        """The teams table, with each team's league, home venue and location."""
        return self.read("teams")

    @cached_property
    def aliases(self) -> DataFrame:
        """Mapping from former team codes to their replacements."""
        return self.read("team_aliases")

    @cached_property
    def known(self) -> DataFrame:
        """Games between known teams, played or not. Uses the preloaded table, if configured, to skip the teams join."""
        if path := get_loaded_games_path(self.spark):
            return self.spark.read.schema(GAMES_SCHEMA).parquet(path).drop("season")
        return filter_known_games(self.read("games"), self.teams, self.aliases)

    def cleaned_games(self) -> DataFrame:
        """Return the raw games between known teams, with aliases applied once to every team code and abbreviation."""
        games = with_load_status(self.read_checked("games"), self.teams, self.aliases)
        return games.filter("status = 'kept'").drop("status")

    @cached_property
    def loaded(self) -> DataFrame:
        """The result of `cleaned_games`, read from the preloaded table if one is configured."""
        return self.known if get_loaded_games_path(self.spark) else self.cleaned_games()

    @cached_property
    def played(self) -> DataFrame:
        """Known games that have a date and a result."""
        played = filter_played_games(self.known)
        return (
            played.filter(F.col("game_date") < self.results_before)
            if self.results_before
            else played
        )

    def with_all_columns(self, projected_df: DataFrame) -> DataFrame:
        """Join a projection of known games to their remaining columns from validated files, and add base columns."""
        games = join_remaining_columns(projected_df, self.read_checked("games"))
        extra_columns = (
            name for name in projected_df.columns if name not in GAMES_SCHEMA.names
        )
        return with_base_columns(games.selectExpr(*GAMES_SCHEMA.names, *extra_columns))

    @cached_property
    def normals(self) -> DataFrame:
        """Temperature normals per town and calendar day."""
        return compute_temperature_normals(
            self.read("weather"), get_climate_end_year(self.spark)
        )

    @cached_property
    def schedules(self) -> DataFrame:
        """Schedule documents that parsed successfully."""
        return self._documents(
            "schedule_docs", read_schedules, partial(self._dated, "schedule_date")
        )

    @cached_property
    def game_documents(self) -> DataFrame:
        """Pre-game documents that parsed successfully."""
        return self._documents("game_docs", read_game_documents, lambda df: df)

    @cached_property
    def odds(self) -> DataFrame:
        """Successful odds responses that could be parsed."""
        return self._documents(
            "odds_docs", read_odds, partial(self._dated, "odds_date")
        )

    def documents_of(self, games: DataFrame) -> DataFrame:
        """Return the valid pre-game documents for `games`, without parsing any others."""
        filter_by_game_id = partial(
            lookup,
            table=games.select("game_id").distinct(),
            keys=["game_id"],
            how="left_semi",
        )
        return self._documents("game_docs", read_game_documents, filter_by_game_id)

    def _documents(
        self, name: str, parse_fn: Transform, filter_fn: Transform
    ) -> DataFrame:
        """Read filtered documents from the preloaded typed tables, or else filter the raw table and then parse it."""
        if path := get_loaded_documents_path(self.spark):
            return filter_fn(self.spark.read.parquet(f"{path}/{name}").drop("items"))
        return parse_fn(filter_fn(self.read(name)))

    def _dated(self, date_col: str, df: DataFrame) -> DataFrame:
        return df.filter(F.col(date_col) >= self.first_date) if self.first_date else df
