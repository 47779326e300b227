"""Queries over feed documents and user forecast requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkline.dataset import Dataset
from rinkline.jobs.incremental import fixture_table, upsert_fixtures
from rinkline.jobs.lines import LineTable
from rinkline.operators import odds, pregame, requests, schedule
from rinkline.plans import resolve_output_folder
from rinkline.sources.schemas import FIXTURE_KEY
from rinkline.sources.storage import write_table


def _read_valid_requests(data: Dataset) -> DataFrame:
    return requests.well_formed(
        requests.parse_requests(data.read("forecast_requests")), data.teams
    )


def schedule_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """List numbered matches by league and date, with start time, season and head-to-head game count."""
    data = Dataset(spark, data_dir)
    return schedule.match_board(data.schedules, data.known)


def fixture_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert schedules into the fixture table in two batches, oldest first, so postponed games are rescheduled."""
    schedules = Dataset(spark, data_dir).schedules
    is_first_batch = F.col("doc_id") <= (
        schedules.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    )
    table = fixture_table(spark, resolve_output_folder(spark, output_dir))
    upsert_fixtures(table, schedules.filter(is_first_batch))
    upsert_fixtures(table, schedules.filter(~is_first_batch))
    return table.read().select(
        "game_id", *schedule.LISTING, "first_listed", "last_seen"
    )


def game_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's venue, start time, coaches, officials and roster sizes, as announced pre-game."""
    return pregame.game_contexts(Dataset(spark, data_dir).game_documents).drop(
        "ready_at"
    )


def roster_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each game's dressed and scratched players by side."""
    return pregame.listed_players(Dataset(spark, data_dir).game_documents)


def odds_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten all fetched total-goals quotes and write them to a table."""
    quotes = odds.explode_quotes(Dataset(spark, data_dir).odds)
    return write_table(quotes, resolve_output_folder(spark, output_dir), "odds_quotes")


def line_table_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, keep: int = 7
) -> DataFrame:
    """Commit each day's fetched odds to the line table, expire old versions and return the retained history."""
    line_table = LineTable(spark, resolve_output_folder(spark, output_dir))
    line_table.commit(Dataset(spark, data_dir).read("odds_docs"))
    line_table.table.expire(keep)
    return line_table.history()


def approx_median_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly median and quartiles of each bookmaker's lines."""
    return odds.compute_monthly_quartiles(
        odds.explode_quotes(Dataset(spark, data_dir).odds)
    )


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each user request into teams, date and venue, and validate that it can be forecast."""
    data = Dataset(spark, data_dir)
    return requests.validate(
        requests.parse_requests(data.read("forecast_requests")), data.played, data.teams
    )


def fixture_schedule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to its scheduled game, if any."""
    data = Dataset(spark, data_dir)
    matched_requests = schedule.with_scheduled_game(
        _read_valid_requests(data), data.schedules
    )
    return matched_requests.select(
        "request_id", *FIXTURE_KEY, "matched", "game_id", "game_type", "start_utc"
    )


def bookmaker_total_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median total-goals line across bookmakers for each requested match."""
    data = Dataset(spark, data_dir)
    return odds.with_total_line(_read_valid_requests(data), data.odds, data.teams)


def first_of_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each requested match is the pair's first of the season and whether it is both teams' opener."""
    data = Dataset(spark, data_dir)
    flagged_requests = requests.with_season_openers(
        _read_valid_requests(data), data.played
    )
    return flagged_requests.select(
        "request_id", "match_date", "season_start", "first_meeting", "first_game"
    )
