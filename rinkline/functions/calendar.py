"""Expressions for seasons, stages, date parsing and start times, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASON_FIRST_MONTH = 9
PRESEASON, REGULAR_SEASON, PLAYOFFS = 1, 2, 3


def season_year(date: Column | str) -> Column:
    """Return the start year of the season containing `date`."""
    return F.year(date) - (F.month(date) < SEASON_FIRST_MONTH).cast("int")


def season_start(date: Column | str) -> Column:
    """Return the most recent 1 September on or before `date`."""
    return F.make_date(season_year(date), F.lit(SEASON_FIRST_MONTH), F.lit(1))


def season_label(date: Column | str) -> Column:
    """Return the season label for `date`, e.g. '2021-2022'."""
    year = season_year(date)
    return F.concat(year.cast("string"), F.lit("-"), (year + 1).cast("string"))


def format_season_code(code: Column) -> Column:
    """Format a feed's eight-digit season code as a season label. Other values pass through unchanged."""
    year = F.substring(code, 1, 4)
    label = F.concat(year, F.lit("-"), (year.try_cast("int") + 1).cast("string"))
    return F.when(code.rlike(r"\A[0-9]{8}\z"), label).otherwise(code)


def weekday_and_month_names(date: Column | str) -> dict[str, Column]:
    """Return the English weekday and month names for `date`."""
    return {
        "day_name": F.date_format(date, "EEEE"),
        "match_month": F.date_format(date, "MMMM"),
    }


def tournament_stage(date: Column | str, game_type: Column) -> Column:
    """Return the season stage. Games from 1 September through 10 October are 'preparation' regardless of type."""
    month = F.month(date)
    is_preparation = (month == 9) | ((month == 10) & (F.dayofmonth(date) <= 10))
    regular_stage = (
        F.when(month.isin(10, 11), "early_stage")
        .when(month.isin(12, 1, 2), "mid_stage")
        .otherwise("late_stage")
    )
    return (
        F.when(is_preparation | (game_type == PRESEASON), "preparation")
        .when(game_type == PLAYOFFS, "champion_stage")
        .when(game_type == REGULAR_SEASON, regular_stage)
        .otherwise("unknown")
    )


def typed_date(typed: Column) -> Column:
    """Parse a user-entered yyyy-MM-dd or dd.MM.yy date, or return null if invalid. Years 69-99 map to the 1900s."""
    day, month, year = (F.substring(typed, start, 2) for start in (1, 4, 7))
    century = F.when(year >= "69", "19").otherwise("20")
    iso_date = F.when(
        typed.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), typed
    ).when(
        typed.rlike(r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"),
        F.concat_ws("-", F.concat(century, year), month, day),
    )
    return iso_date.try_cast("date")


def parse_utc_timestamp(timestamp_str: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset, e.g. 2026-01-05T03:00:00Z. Return null for any other format."""
    iso_pattern = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
    return F.regexp_extract(timestamp_str, iso_pattern, 0).try_cast("timestamp")


def to_local_timestamp(instant: Column | str, zone: str = "UTC") -> Column:
    """Convert `instant` to the local date and time in `zone`, as a TIMESTAMP_NTZ."""
    utc = F.timestamp_add(
        "SECOND", F.unix_seconds(instant), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def format_local_time(instant: Column | str, zone: str = "UTC") -> Column:
    """Format `instant` as HH:mm in `zone`."""
    return F.substring(
        F.substring_index(to_local_timestamp(instant, zone).cast("string"), " ", -1),
        1,
        5,
    )
