"""Bookmaker total-goals lines derived from parsed odds responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkline.functions.numeric import sorted_median
from rinkline.functions.sides import side_column_names
from rinkline.operators.games import pair_key_columns
from rinkline.operators.skew import lookup, join_both_sides
from rinkline.sources.schemas import PAIR_KEY

MATCH_KEY = ("odds_date", *PAIR_KEY)


def explode_quotes(odds: DataFrame) -> DataFrame:
    """Return one row per total-goals quote, with its position in the source document."""
    document_columns = ("league", "odds_date", "fetched_at")
    events = odds.selectExpr(
        "doc_id", *document_columns, "posexplode(events) AS (place, event)"
    )
    quotes = events.selectExpr(
        "doc_id",
        *document_columns,
        "place + 1 AS event_no",
        "event.home_team",
        "event.away_team",
        "inline(event.quotes)",
    )
    position_columns = ("doc_id", "event_no", "bookmaker_no", "market_no")
    return quotes.select(
        *position_columns,
        *document_columns,
        *side_column_names("team"),
        "bookmaker",
        "line",
    )


def compute_monthly_quartiles(quotes: DataFrame) -> DataFrame:
    """Compute line quartiles per bookmaker and month, using a mergeable sketch with at most 0.1% rank error."""
    by_month = quotes.fillna("Unknown", "bookmaker").groupBy(
        "bookmaker", F.trunc("odds_date", "month").alias("month")
    )
    quartiles = by_month.agg(
        F.count("*").alias("quotes"),
        F.percentile_approx("line", [0.25, 0.5, 0.75], 1000).alias("q"),
    )
    return quartiles.selectExpr(
        "* EXCEPT (q)", "q[0] AS line_p25", "q[1] AS line_median", "q[2] AS line_p75"
    )


def event_lines() -> Column:
    """Return an array of a document's quoted `events`, each with its 1-based index, teams, quote count and median line."""

    def summarize_event(event: Column, index: Column) -> Column:
        lines = F.sort_array(event["quotes"]["line"])
        team_fields = (event[name].alias(name) for name in side_column_names("team"))
        quote_stats = F.size(lines).alias("quotes"), sorted_median(lines).alias(
            "total_line"
        )
        return F.struct((index + 1).alias("event_no"), *team_fields, *quote_stats)

    return F.filter(
        F.transform("events", summarize_event), lambda event: event["quotes"] > 0
    )


def _explode_quoted_events(odds: DataFrame) -> DataFrame:
    """Return the quote count and median line for each event that has both team names and at least one quote."""
    document_columns = ("odds_date", "fetched_at", "doc_id")
    events = (
        odds.selectExpr(*document_columns, "posexplode(events) AS (place, event)")
        .filter(
            "size(event.quotes) > 0 AND event.home_team IS NOT NULL AND event.away_team IS NOT NULL"
        )
        .withColumn("lines", F.sort_array("event.quotes.line"))
    )
    return events.select(
        *document_columns,
        "place",
        F.col("event.home_team").alias("home_name"),
        F.col("event.away_team").alias("away_name"),
        F.size("lines").alias("quotes"),
        sorted_median(F.col("lines")).alias("line"),
    )


def with_total_line(
    fixtures: DataFrame, odds: DataFrame, teams: DataFrame
) -> DataFrame:
    """Add `quotes` and the median `total_line` from the latest odds for `match_date`. Fixture rows must be distinct.

    Feeds identify a team by code or full name, on either side. Several teams may share a name, so each fixture
    is expanded to its four code/name combinations before the join; events are never duplicated.
    """
    version = F.struct("fetched_at", "doc_id")
    latest_odds = odds.groupBy("league", "odds_date").agg(
        F.max_by(F.struct("fetched_at", "doc_id", "events"), version).alias("document")
    )
    name_keys = {
        "name_a": F.least(*side_column_names("name")),
        "name_b": F.greatest(*side_column_names("name")),
    }
    offers = (
        _explode_quoted_events(latest_odds.select("odds_date", "document.*"))
        .withColumns(name_keys)
        .groupBy(F.col("odds_date").alias("match_date"), *name_keys)
        .agg(F.min(F.struct("doc_id", "place", "quotes", "line")).alias("offer"))
    )
    name_variants = join_both_sides(
        fixtures,
        teams.selectExpr("team", "array_compact(array(team, full_name)) AS name"),
    )
    for name in side_column_names("name"):
        name_variants = name_variants.withColumn(name, F.explode_outer(name))
    has_both_names = F.expr("home_name IS NOT NULL AND away_name IS NOT NULL")
    name_variants = name_variants.withColumns(
        {key: F.when(has_both_names, value) for key, value in name_keys.items()}
    )
    joined = lookup(name_variants, offers, ["match_date", *name_keys])
    first_offers = joined.groupBy(*fixtures.columns).agg(F.min("offer").alias("offer"))
    return first_offers.selectExpr(
        *fixtures.columns,
        "coalesce(offer.quotes, 0) AS quotes",
        "offer.line AS total_line",
    )


def build_line_snapshots(odds: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the line for each document and team pair as a single-snapshot movement record for `merge_movements`."""
    team_aliases = teams.selectExpr(
        "team", "stack(2, 0, team, 1, full_name) AS (preference, name)"
    )
    name_to_team = team_aliases.groupBy("name").agg(
        F.min(F.struct("preference", "team"))["team"].alias("team")
    )
    events = join_both_sides(_explode_quoted_events(odds), name_to_team, "name").filter(
        "home_team <> away_team"
    )
    lines = (
        events.withColumns(pair_key_columns())
        .groupBy(*MATCH_KEY, "fetched_at", "doc_id")
        .agg(F.min_by("line", "place").alias("line"))
    )
    snapshot_exprs = (
        f"struct(fetched_at, doc_id, line) AS {alias}"
        for alias in ("opening", "latest")
    )
    return lines.selectExpr(
        *MATCH_KEY,
        "1L AS snapshots",
        *snapshot_exprs,
        "line AS low_line",
        "line AS high_line",
    )


def merge_movements(movements: DataFrame) -> DataFrame:
    """Merge partial line-movement aggregates for each match. The result is independent of input order."""
    return movements.groupBy(*MATCH_KEY).agg(
        F.sum("snapshots").alias("snapshots"),
        F.min("opening").alias("opening"),
        F.max("latest").alias("latest"),
        F.min("low_line").alias("low_line"),
        F.max("high_line").alias("high_line"),
    )
