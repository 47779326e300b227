"""Parse fetched JSON responses into typed rows, in batch or streaming mode.

The feeds are loosely typed: any field may be missing or have an unexpected type. The schemas therefore declare the
nesting and use VARIANT for leaf fields, so a malformed value does not invalidate its whole document. Each body is
parsed once, and only the extracted fields are shuffled downstream.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rinkline.functions.calendar import parse_utc_timestamp
from rinkline.functions.json_values import (
    localized_text,
    number,
    parse_document,
    cast_to_schema,
    text,
)
from rinkline.sources.schemas import SIDES
from rinkline.sources.storage import stage

log = logging.getLogger(__name__)

_TEAM_SCHEMA = "struct<id: variant, abbrev: variant>"
_NAME_SCHEMA = "struct<default: variant>"
_PLAYERS_SCHEMA = (
    "array<struct<teamId: variant, firstName: variant, lastName: variant>>"
)
_TEAM_INFO_SCHEMA = f"struct<headCoach: {_NAME_SCHEMA}, scratches: {_PLAYERS_SCHEMA}>"

SCHEDULE_SCHEMA = f"""struct<games: array<struct<
    id: variant, season: variant, gameType: variant, startTimeUTC: variant, homeTeam: {_TEAM_SCHEMA}, awayTeam: {_TEAM_SCHEMA}>>>"""
LANDING_SCHEMA = f"struct<gameDate: variant, startTimeUTC: variant, venue: {_NAME_SCHEMA}, homeTeam: {_TEAM_SCHEMA}, awayTeam: {_TEAM_SCHEMA}>"
RIGHT_RAIL_SCHEMA = f"""struct<gameInfo: struct<
    referees: array<{_NAME_SCHEMA}>, linesmen: array<{_NAME_SCHEMA}>, homeTeam: {_TEAM_INFO_SCHEMA}, awayTeam: {_TEAM_INFO_SCHEMA}>>"""
PLAY_BY_PLAY_SCHEMA = f"struct<rosterSpots: {_PLAYERS_SCHEMA}>"
ODDS_SCHEMA = """array<struct<home_team: variant, away_team: variant, bookmakers: array<struct<
    key: variant, markets: array<struct<key: variant, outcomes: array<struct<point: variant>>>>>>>>"""


def read_schedules(documents: DataFrame) -> DataFrame:
    """Return parseable schedule documents, each with its array of `games`."""
    return _filter_readable(judge_schedules(documents), "schedule")


def read_odds(documents: DataFrame) -> DataFrame:
    """Return successful, parseable odds responses, each with its array of `events` and their total-goals `quotes`."""
    return _filter_readable(judge_odds(documents), "odds")


def read_game_documents(documents: DataFrame) -> DataFrame:
    """Return parseable game documents. Each row populates `landing`, `right_rail` or `play_by_play`, per `doc_kind`."""
    return _filter_readable(judge_game_documents(documents), "game")


def judge_schedules(documents: DataFrame) -> DataFrame:
    """Parse and validate schedule documents, adding `games`, a `verdict` and the game count as `items`."""
    df = _with_parsed_body(documents).withColumn(
        "parsed", cast_to_schema(F.col("parsed"), SCHEDULE_SCHEMA)
    )
    fields = {
        "games": F.transform("parsed.games", _parse_schedule_entry),
        "items": _count("parsed.games"),
    }
    return df.withColumns(
        {**fields, "verdict": F.expr("nvl2(parsed, 'ok', 'unreadable')")}
    ).drop("parsed")


def judge_odds(documents: DataFrame) -> DataFrame:
    """Parse and validate odds responses, adding `events`, a `verdict` and the quote count as `items`."""
    df = _with_parsed_body(documents).withColumn(
        "parsed",
        F.when(
            F.col("http_status") == 200, cast_to_schema(F.col("parsed"), ODDS_SCHEMA)
        ),
    )
    verdict = F.expr(
        "if(http_status = 200, nvl2(parsed, 'ok', 'unreadable'), 'failed')"
    )
    df = df.withColumns(
        {"events": F.transform("parsed", _parse_odds_event), "verdict": verdict}
    )
    return df.withColumn(
        "items", _count(F.flatten(F.array_compact("events.quotes")))
    ).drop("parsed")


def judge_game_documents(documents: DataFrame) -> DataFrame:
    """Parse and validate game documents, adding a column per kind, a `verdict` and the team/player count as `items`."""
    parsers = {
        "landing": (LANDING_SCHEMA, _parse_landing),
        "right_rail": (RIGHT_RAIL_SCHEMA, _parse_right_rail),
        "play_by_play": (PLAY_BY_PLAY_SCHEMA, _parse_play_by_play),
    }
    doc_kind = F.col("doc_kind")
    bodies = {
        name: F.when(doc_kind == name, cast_to_schema(F.col("parsed"), schema))
        for name, (schema, _) in parsers.items()
    }
    fields = {
        name: F.when(F.isnotnull(name), extract(F.col(name)))
        for name, (_, extract) in parsers.items()
    }
    is_readable = F.expr(" OR ".join(f"{name} IS NOT NULL" for name in parsers))
    verdict = (
        F.when(is_readable, "ok")
        .when(doc_kind.isin(*parsers), "unreadable")
        .otherwise("unknown_kind")
    )
    teams = F.array_compact(
        F.array(*(text(F.col(f"landing.{side}Team.abbrev")) for side in SIDES))
    )
    item_arrays = (
        teams,
        *(f"right_rail.gameInfo.{side}Team.scratches" for side in SIDES),
        "play_by_play.rosterSpots",
    )
    df = _with_parsed_body(documents).withColumns(bodies)
    return df.withColumns(
        {**fields, "verdict": verdict, "items": sum(map(_count, item_arrays))}
    ).drop("parsed")


DOCUMENT_VALIDATORS = {
    "schedule_docs": judge_schedules,
    "game_docs": judge_game_documents,
    "odds_docs": judge_odds,
}


def _count(elements: Column | str) -> Column:
    return F.zeroifnull(F.array_size(elements))


def _with_parsed_body(documents: DataFrame) -> DataFrame:
    # An object with duplicate keys is still valid JSON; the last value is used.
    documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if not documents.isStreaming:
        documents = _repartition_for_parsing(documents)
    return documents.withColumn("parsed", parse_document(F.col("body")))


def _repartition_for_parsing(documents: DataFrame) -> DataFrame:
    """Repartition inputs with few files, since one small, highly compressed file can take minutes to parse."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        len(documents.inputFiles()) < cores
        and documents.rdd.getNumPartitions() <= cores
    )
    return documents.repartition(cores, "doc_id") if needs_repartition else documents


def _filter_readable(validated_df: DataFrame, label: str) -> DataFrame:
    """Keep valid documents and report the skipped count in the log (batch) or progress metrics (streaming)."""
    df = validated_df.withColumn("readable", F.col("verdict") == "ok").drop(
        "body", "verdict", "items"
    )
    skipped_count = F.count_if(~F.col("readable")).alias("skipped")
    if df.isStreaming:
        return (
            df.observe(f"{label}_documents", skipped_count)
            .filter("readable")
            .drop("readable")
        )
    observation = Observation()
    example_id = F.min(F.when(~F.col("readable"), F.col("doc_id"))).alias("example")
    readable_df = stage(
        df.observe(observation, skipped_count, example_id)
        .filter("readable")
        .drop("readable"),
        f"{label}-documents",
    )
    metrics = observation.get
    if metrics["skipped"]:
        message = "Skipped %d failed or unreadable %s documents, such as doc_id %d."
        log.warning(message, metrics["skipped"], label, metrics["example"])
    return readable_df


def _parse_schedule_entry(game: Column) -> Column:
    season = game["season"]
    return F.struct(
        number(game["id"], "bigint").cast("string").alias("game_id"),
        number(game["gameType"], "int").alias("game_type"),
        *(text(game[f"{side}Team"]["abbrev"]).alias(f"{side}_team") for side in SIDES),
        parse_utc_timestamp(text(game["startTimeUTC"])).alias("start_utc"),
        F.coalesce(
            text(season), F.when(number(season).isNotNull(), F.to_json(season))
        ).alias("season"),
    )


def _parse_odds_event(event: Column) -> Column:
    quotes = F.flatten(
        F.array_compact(F.transform(event["bookmakers"], _parse_bookmaker_quotes))
    )
    return F.struct(
        *(text(event[f"{side}_team"]).alias(f"{side}_team") for side in SIDES),
        quotes.alias("quotes"),
    )


def _parse_bookmaker_quotes(bookmaker: Column, bookmaker_index: Column) -> Column:
    def parse_quote(market: Column, market_index: Column) -> Column:
        return F.struct(
            (bookmaker_index + 1).alias("bookmaker_no"),
            (market_index + 1).alias("market_no"),
            text(bookmaker["key"]).alias("bookmaker"),
            F.when(
                text(market["key"]) == "totals",
                number(F.get(market["outcomes"], 0)["point"]),
            ).alias("line"),
        )

    return F.filter(
        F.transform(bookmaker["markets"], parse_quote),
        lambda quote: quote["line"].isNotNull(),
    )


def _parse_landing(body: Column) -> Column:
    return F.struct(
        text(body["gameDate"]).alias("game_date"),
        parse_utc_timestamp(text(body["startTimeUTC"])).alias("start_utc"),
        text(body["venue"]["default"]).alias("venue"),
        *(text(body[f"{side}Team"]["abbrev"]).alias(f"{side}_team") for side in SIDES),
        *(
            number(body[f"{side}Team"]["id"], "bigint").alias(f"{side}_id")
            for side in SIDES
        ),
    )


def _parse_right_rail(body: Column) -> Column:
    info = body["gameInfo"]
    return F.struct(
        *(
            text(info[f"{side}Team"]["headCoach"]["default"]).alias(f"{side}_coach")
            for side in SIDES
        ),
        *(
            text(F.get(info["referees"], index)["default"]).alias(
                f"referee_{index + 1}"
            )
            for index in (0, 1)
        ),
        *(
            text(F.get(info["linesmen"], index)["default"]).alias(
                f"linesman_{index + 1}"
            )
            for index in (0, 1)
        ),
        *(
            _parse_named_players(info[f"{side}Team"]["scratches"]).alias(
                f"{side}_scratches"
            )
            for side in SIDES
        ),
    )


def _parse_play_by_play(body: Column) -> Column:
    return F.struct(_parse_named_players(body["rosterSpots"]).alias("dressed"))


def _parse_named_players(players: Column) -> Column:
    def parse_player(player: Column, index: Column) -> Column:
        name = F.trim(
            F.concat_ws(
                " ",
                localized_text(player["firstName"]),
                localized_text(player["lastName"]),
            )
        )
        team_id = number(player["teamId"], "bigint")
        return F.struct(
            (index + 1).alias("position"),
            name.alias("player_name"),
            team_id.alias("team_id"),
        )

    return F.coalesce(
        F.filter(
            F.transform(players, parse_player),
            lambda player: player["player_name"] != "",
        ),
        F.array(),
    )
