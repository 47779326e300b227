"""Versioned table of bookmaker lines, with one version per fetch day and time travel to earlier versions."""

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkline.functions.calendar import to_local_timestamp
from rinkline.operators.odds import event_lines
from rinkline.operators.skew import lookup
from rinkline.sources.documents import read_odds
from rinkline.sources.keyed_table import KeyedTable
from rinkline.sources.storage import create_local_dataframe

SNAPSHOT_KEY = ("league", "odds_date")
LINES_SCHEMA = """version int, fetch_day date, league string, odds_date date, event_no int, doc_id bigint,
    home_team string, away_team string, quotes int, total_line double"""


@dataclass(frozen=True)
class LineTable:
    """The `lines` table in `folder`, holding the lines of the latest valid document per league and odds date.

    Versions are numbered from 1, with one for each UTC day that has at least one fetch.
    """

    spark: SparkSession
    folder: str

    @property
    def table(self) -> KeyedTable:
        """The underlying keyed table. A day's fetches cover few odds dates, so they touch only a few partitions."""
        return KeyedTable(
            self.spark, f"{self.folder}/lines", SNAPSHOT_KEY, spread_by=["odds_date"]
        )

    def commit(self, documents: DataFrame) -> list[dt.date]:
        """Commit one version per fetch day in the odds `documents` after the last committed day, and return those days.

        A version is created even if the day has no changes. A late-arriving document, whose fetch day is already
        committed, is applied in the next version if it is still the latest for its key.
        """
        fetch_day = to_local_timestamp("fetched_at").cast("date")
        fetch_order = F.struct("fetched_at", "doc_id")
        last_day = (
            dt.date.fromisoformat(self.table.log.read().label)
            if self.table.next_version()
            else dt.date.min
        )
        new_days = sorted(
            date
            for (date,) in documents.select(fetch_day).distinct().collect()
            if date > last_day
        )
        if not new_days:
            return new_days
        if self.table.next_version():
            stored = self.table.read(documents).select(
                *SNAPSHOT_KEY, fetch_order.alias("stored")
            )
            documents = lookup(documents, stored, SNAPSHOT_KEY).filter(
                F.isnull("stored") | (fetch_order > F.col("stored"))
            )

        step = F.greatest(
            F.array_position(F.lit(new_days), fetch_day) - 1, F.lit(0)
        ).alias("step")
        snapshots = read_odds(documents).select(
            *SNAPSHOT_KEY, step, "fetched_at", "doc_id", event_lines().alias("lines")
        )
        latest = F.max_by(F.struct("fetched_at", "doc_id", "lines"), fetch_order).alias(
            "newest"
        )
        updates = (
            snapshots.groupBy(*SNAPSHOT_KEY, "step")
            .agg(latest)
            .select(*SNAPSHOT_KEY, "step", "newest.*")
        )
        self.table.upsert_each(updates, "step", [date.isoformat() for date in new_days])
        return new_days

    def versions(self) -> list[int]:
        """Return the available version numbers."""
        return [version + 1 for version in self.table.log.versions()]

    def read(self, version: int) -> DataFrame:
        """Return one `LINES_SCHEMA` row per quoted event as of `version`. Raises if the version has expired."""
        fetch_day = dt.date.fromisoformat(self.table.log.read(version - 1).label)
        events = self.table.read(version=version - 1).select(
            *SNAPSHOT_KEY, "doc_id", F.inline("lines")
        )
        versioned = events.withColumns(
            {"version": F.lit(version), "fetch_day": F.lit(fetch_day)}
        )
        return versioned.select(
            *(column.split()[0] for column in LINES_SCHEMA.split(","))
        )

    def history(self) -> DataFrame:
        """Return the union of all available versions."""
        return reduce(
            DataFrame.union,
            map(self.read, self.versions()),
            create_local_dataframe(self.spark, [], LINES_SCHEMA),
        )
