"""Schemas for all input tables, and column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, INSTANT = DateType(), TimestampType()

SIDES = ("home", "away")
PAIR_KEY = ("team_a", "team_b")
GAME_ORDER = ("game_date", "game_id")
FIXTURE_KEY = ("home_team", "away_team", "match_date")
COACH_COLUMNS = ("home_coach", "away_coach")
OFFICIAL_COLUMNS = ("referee_1", "referee_2", "linesman_1", "linesman_2")

UNKNOWN = "Unknown"
NOT_AVAILABLE = "N/A"

_SKATER_COUNTS = (
    "count goals assists hits pim blockedshots shifts plusminus giveaways takeaways"
)
_STRENGTHS = "evenstrength powerplay shorthanded"


def _build_fields(
    data_type: DataType, names: str, template: str = "{}"
) -> list[StructField]:
    return [StructField(template.format(name), data_type) for name in names.split()]


def _home_away_fields(data_type: DataType, names: str) -> list[StructField]:
    return [
        StructField(f"{side}_{name}", data_type)
        for name in names.split()
        for side in SIDES
    ]


def _team_header_fields(side: str) -> list[StructField]:
    template = side + "_{}"
    return [
        *_build_fields(LONG, "id", template),
        *_build_fields(TEXT, "abbrev", template),
        *_build_fields(INT, "score sog", template),
        *_build_fields(TEXT, "name city", template),
    ]


def _player_total_fields(side: str) -> list[StructField]:
    template = side + "_{}"
    return [
        *_build_fields(INT, _SKATER_COUNTS, side + "_forwards_{}"),
        *_build_fields(INT, _SKATER_COUNTS, side + "_defense_{}"),
        *_build_fields(
            DOUBLE,
            "forwards_avg defense_avg forwards_total defense_total skaters_total",
            template + "_toi",
        ),
        *_build_fields(
            INT,
            "total_plusminus total_giveaways total_takeaways goalies_count goalies_saves",
            template,
        ),
        *_build_fields(DOUBLE, "goalies_savepctg", template),
        *_build_fields(INT, _STRENGTHS, side + "_goalies_{}_shots_against"),
        *_build_fields(INT, _STRENGTHS, side + "_goalies_{}_goals_against"),
        *_build_fields(INT, "goalies_total_shots_against", template),
    ]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


GAMES_SCHEMA = StructType(
    [
        *_build_schema(
            game_id=TEXT,
            game_date=DATE,
            game_type=INT,
            venue=TEXT,
            period_type=TEXT,
            period_number=INT,
        ),
        *_team_header_fields("home"),
        *_team_header_fields("away"),
        *_player_total_fields("home"),
        *_player_total_fields("away"),
        *_home_away_fields(DOUBLE, "puck_control_total"),
        *_build_fields(TEXT, " ".join(OFFICIAL_COLUMNS + COACH_COLUMNS)),
        *_home_away_fields(DOUBLE, "faceoffwinningpctg powerplaypctg"),
        *_home_away_fields(INT, "pim hits blockedshots giveaways takeaways"),
        *_build_schema(
            game_time=TEXT, home_team=TEXT, away_team=TEXT, neutral_site=BooleanType()
        ),
        *_home_away_fields(INT, "powerplay_chances"),
        *_build_schema(
            total_shots_home=INT, total_shots_away=INT, game_duration=DOUBLE
        ),
    ]
)

SCHEMAS = {
    "games": GAMES_SCHEMA,
    "scratches": _build_schema(
        id=LONG, game_id=TEXT, team_type=TEXT, player_name=TEXT, scratch_order=INT
    ),
    "game_period_stats": StructType(
        [
            *_build_schema(id=LONG, game_id=TEXT, period_number=INT, period_type=TEXT),
            *_build_fields(INT, "goals_home goals_away shots_home shots_away"),
            *_home_away_fields(DOUBLE, "puck_control"),
            *_home_away_fields(INT, "pim hits"),
        ]
    ),
    "game_stars": StructType(
        [
            *_build_schema(id=LONG, game_id=TEXT, star_number=INT),
            *_build_fields(TEXT, "player_id player_name team position"),
            *_build_fields(INT, "goals assists points"),
        ]
    ),
    "teams": StructType(
        [
            *_build_fields(TEXT, "team league conference division full_name venue"),
            *_build_fields(DOUBLE, "lat lon"),
        ]
    ),
    "team_aliases": _build_schema(old_code=TEXT, new_code=TEXT),
    "weather": _build_schema(team=TEXT, obs_date=DATE, tavg=DOUBLE),
    "schedule_docs": _build_schema(
        doc_id=LONG, league=TEXT, schedule_date=DATE, fetched_at=INSTANT, body=TEXT
    ),
    "game_docs": _build_schema(
        doc_id=LONG, game_id=TEXT, doc_kind=TEXT, fetched_at=INSTANT, body=TEXT
    ),
    "odds_docs": _build_schema(
        doc_id=LONG,
        league=TEXT,
        odds_date=DATE,
        http_status=INT,
        fetched_at=INSTANT,
        body=TEXT,
    ),
    "forecast_requests": _build_schema(
        request_id=LONG,
        requested_at=INSTANT,
        home_input=TEXT,
        away_input=TEXT,
        date_input=TEXT,
    ),
}

GAME_NUMERIC_COLUMNS = tuple(
    field.name for field in GAMES_SCHEMA if isinstance(field.dataType, NumericType)
)

# Numeric columns that identify a game or restate its score, and so are not gameplay statistics.
_NON_STATISTIC_COLUMNS = {"game_type", "game_duration"} | {
    f"{side}_{name}"
    for side in SIDES
    for name in (
        "id",
        "score",
        "forwards_goals",
        "defense_goals",
        "forwards_assists",
        "defense_assists",
    )
}
BOX_SCORE_COLUMNS = tuple(
    name for name in GAME_NUMERIC_COLUMNS if name not in _NON_STATISTIC_COLUMNS
)

# The compact set of model features; none of them leaks the score.
PLAY_COUNT_COLUMNS = tuple(
    f"{side}_{name}"
    for side in SIDES
    for name in (
        "sog",
        "hits",
        "pim",
        "blockedshots",
        "giveaways",
        "takeaways",
        "powerplay_chances",
    )
)
