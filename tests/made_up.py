"""Input tables for tests. All teams, people, documents and corrupt records are synthetic."""

import datetime as dt
import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rinkline.sources.schemas import (
    DOUBLE,
    GAME_NUMERIC_COLUMNS,
    GAMES_SCHEMA,
    OFFICIAL_COLUMNS,
    SCHEMAS,
    SIDES,
)

NAN = float("nan")
MATCH_DAY = dt.date(2026, 2, 22)


def parse_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_rows(table: str, *values: tuple) -> list[dict]:
    """Build row dicts from tuples given in the table's column order."""
    return [dict(zip(SCHEMAS[table].names, row, strict=False)) for row in values]


def team(
    code: str,
    league: str = "NORTH",
    lat: float | None = 50.0,
    lon: float = 10.0,
    **columns,
) -> dict:
    return {
        "team": code,
        "league": league,
        "conference": "EAST",
        "division": "A",
        "lat": lat,
        "lon": lon,
        **columns,
    }


def make_game(
    game_id: str,
    date: dt.date | str | None,
    home: str | None,
    away: str | None,
    *score,
    **columns,
) -> dict:
    """Build a game with a random box score. If `score` is omitted, goals correlate with shots so models can learn them."""
    rng = np.random.default_rng(zlib.crc32(game_id.encode()))
    row = {
        name: (
            rng.random()
            if GAMES_SCHEMA[name].dataType == DOUBLE
            else rng.integers(1, 25)
        )
        for name in GAME_NUMERIC_COLUMNS
    }
    row |= {name: f"Official {rng.integers(4)}" for name in OFFICIAL_COLUMNS}
    for side_index, (side, code) in enumerate(zip(SIDES, (home, away), strict=True)):
        shots = int(rng.integers(10, 60))
        goals = score[side_index] if score else shots // 9 + int(rng.integers(2))
        row |= {
            f"{side}_team": code,
            f"{side}_abbrev": code,
            f"{side}_sog": shots,
            f"{side}_score": goals,
        }
        row[f"{side}_coach"] = f"Coach {rng.integers(2)} of {code}"
    row |= {
        "game_id": game_id,
        "game_date": parse_date(date) if isinstance(date, str) else date,
        "game_type": 2,
    }
    return row | {
        "venue": f"{home} Rink",
        "game_time": "19:00",
        "period_number": 3,
        "game_duration": 60.0,
        **columns,
    }


def make_series(
    team_a: str, team_b: str, count: int, days_apart: float = 9
) -> list[dict]:
    """Build `count` head-to-head games ending in February 2026. Game IDs are not in date order."""
    games = []
    for offset in range(count):
        home, away = (team_a, team_b) if offset % 5 < 3 else (team_b, team_a)
        date = dt.date(2026, 2, 10) - dt.timedelta(days=int(offset * days_apart))
        games.append(
            make_game(f"{team_a}{team_b}{offset * 7919 % 10007}", date, home, away)
        )
    return games


def write_part(base_dir: Path, part: str, **tables: list[dict]) -> str:
    """Write one Parquet part file to each of the given tables."""
    for name, rows in tables.items():
        path = base_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
            path / f"{part}.parquet",
        )
    return str(base_dir)


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Write a complete input directory. Omitted tables are written empty."""
    return write_part(
        base_dir, "first", **{name: tables.get(name, []) for name in SCHEMAS}
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with team pairs in every size tier and examples of each data quality issue."""
    fetch_times = [dt.datetime(2026, 2, 1, hour, tzinfo=dt.UTC) for hour in range(4)]
    return {
        "teams": [
            team("AAA", full_name="Alpha Owls", venue="Alpha Hall"),
            team("BBB", lat=60.5, lon=-20.25, division="B", full_name="Twin Name"),
            team("CCC", lat=None, conference="WEST", full_name="Twin Name"),
            team("DDD", "SOUTH", lat=NAN, full_name="AAA"),
            team("ÉÉÉ", "SOUTH"),
            team("IDLE"),
        ],
        "team_aliases": make_rows(
            "team_aliases",
            ("OLD", "AAA"),
            ("OLDER", "OLD"),
            ("GUEST", None),
            ("IDLE", "BBB"),
        ),
        "games": [
            *make_series("AAA", "BBB", 104),
            *make_series("AAA", "CCC", 33),
            *make_series("BBB", "DDD", 12),
            *_make_edge_case_games(),
        ],
        "scratches": make_rows(
            "scratches",
            *(
                (-n, game_id, "home", name)
                for n, (game_id, name) in enumerate(_ABSENCE_ROWS, 1)
            ),
            *(
                (-20, "twice", "HOME", "Ann"),
                (-21, "twice", None, "Ann"),
                (-22, "twice", "away", "Ann"),
            ),
        ),
        "game_period_stats": make_rows(
            "game_period_stats",
            *(
                (-1, "twice", 1, "REG", 9, 9),
                (-2, "twice ", 1, "reg", 2, None),
                (-3, "twice", None, "OT", 1, 1),
            ),
            *((-4, "unscored", 1, "REG", 1, 1), (-5, None, 1, "SO", 1, 1)),
        ),
        "game_stars": make_rows(
            "game_stars",
            (-1, "twice", 0),
            (-2, "twice", None),
            (-3, "  ", 1),
            (-4, "nowhere", 4),
        ),
        "weather": make_rows(
            "weather",
            *(
                (code, parse_date(date), tavg)
                for code, date, tavg in _WEATHER_READING_ROWS
            ),
        ),
        "schedule_docs": make_rows("schedule_docs", *_make_schedule_rows(fetch_times)),
        "game_docs": make_rows("game_docs", *_make_game_document_rows(fetch_times)),
        "odds_docs": make_rows("odds_docs", *_make_odds_rows(fetch_times)),
        "forecast_requests": make_rows(
            "forecast_requests",
            *(
                (-n, fetch_times[0], *request)
                for n, request in enumerate(_REQUEST_ROWS, 1)
            ),
        ),
    }


_ABSENCE_ROWS = [
    ("twice", "Ann"),
    (" twice", "Ann"),
    ("twice", "ANN"),
    ("twice", ""),
    ("twice", None),
    (None, "Bo"),
]
_WEATHER_READING_ROWS = [
    *(
        ("AAA", "2024-02-29", -3.0),
        ("AAA", "2024-02-29", -5.0),
        ("AAA", "2020-02-29", 2.0),
    ),
    *(
        ("AAA", "2005-02-22", 99.0),
        ("AAA", "2006-02-22", 1.0),
        ("AAA", "2006-01-10", -9.0),
    ),
    *(
        ("AAA", "2026-02-10", 4.0),
        ("AAA", "2026-02-10", NAN),
        ("AAA", "2027-02-10", 99.0),
        ("BBB", "2020-01-05", None),
    ),
]
_REQUEST_ROWS = [
    *(
        ("AAA", "BBB", "2026-02-22"),
        (" aaa", "bbb ", "22.02.26 "),
        ("BBB", "AAA", "2026-02-22"),
    ),
    *(
        ("AAA", "CCC", "2026-02-22"),
        ("CCC", "AAA", "2026-10-01"),
        ("DDD", "BBB", "01.01.69"),
    ),
    *(
        ("ééé", "AAA", "29.02.68"),
        ("AAA", "AAA", "2026-02-22"),
        ("CCC", "DDD", "2026-02-22"),
    ),
    *(
        ("OLD", "BBB", "2026-02-22"),
        (None, "BBB", "2026-02-22"),
        ("AAA", "BBB", "2026-02-30"),
    ),
    *(("AAA", "BBB", "2026-2-22"), ("AAA", "BBB", "2026-02-22\n"), ("", "", None)),
]


def _make_edge_case_games() -> list[dict]:
    null_stats = {
        name: None for name in GAME_NUMERIC_COLUMNS if not name.endswith("_score")
    }
    return [
        *(
            make_game(
                f"marathon{n}", "2025-11-15", *("AAA", "BBB")[:: 1 if n % 3 else -1]
            )
            for n in range(23)
        ),
        *(
            make_game(game_id, "2024-02-29", "OLD", "CCC", 2, 2)
            for game_id in ("twice", " twice", "copy")
        ),
        make_game(
            "lonely", "2025-08-31", "ÉÉÉ", "AAA", 0, 0, venue=None, game_type=None
        ),
        make_game(
            "renamed",
            "2025-09-01",
            "AAA",
            "IDLE",
            1,
            0,
            home_coach=None,
            referee_1="nan",
            referee_2="",
        ),
        make_game(
            "same coach",
            "2025-10-10",
            "BBB",
            "DDD",
            1,
            4,
            home_coach="Twin",
            away_coach="Twin",
            period_number=5,
        ),
        make_game(
            "blank", "2025-10-11", "AAA", "BBB", 3, 1, **null_stats, linesman_1=None
        ),
        make_game(
            "nan",
            "2025-12-01",
            "CCC",
            "AAA",
            3,
            1,
            game_duration=NAN,
            away_goalies_savepctg=NAN,
        ),
        make_game(
            "zero",
            "2025-12-02",
            "CCC",
            "AAA",
            0,
            1,
            game_duration=0.0,
            home_goalies_total_shots_against=0,
        ),
        make_game("itself", "2025-01-05", "OLD", "AAA", 1, 0),
        make_game("alias of alias", "2025-01-05", "OLDER", "BBB", 1, 0),
        make_game("guest", "2025-01-05", "AAA", "GUEST", 1, 0),
        make_game("lower case", "2025-01-05", "aaa", None, 1, 0),
        make_game("undated", None, "AAA", "BBB", 1, 0),
        make_game("unscored", "2025-01-06", "CCC", "DDD", 1, None),
    ]


def _make_schedule_entry(
    game_id: object,
    home: object,
    away: object,
    start: object = "2026-02-23T00:30:00Z",
    **overrides,
) -> dict:
    sides = {"homeTeam": {"abbrev": home}, "awayTeam": {"abbrev": away}}
    return {
        "id": game_id,
        "season": 20252026,
        "gameType": 2,
        "startTimeUTC": start,
        **sides,
        **overrides,
    }


def _make_schedule_rows(fetch_times: list[dt.datetime]) -> list[tuple]:
    games = [
        _make_schedule_entry(
            9007199254740993, "AAA", "CCC", "2026-02-25T00:30:00Z", season="20252026"
        ),
        _make_schedule_entry(71, "AAA", "BBB"),
        _make_schedule_entry("72", 5, {"a": 1}, "TBD", season="spring", gameType="2"),
        None,
        "text",
        _make_schedule_entry(73, "ÉÉÉ", "AAA", 17, season=2026, gameType=True),
    ]
    body = json.dumps({"games": games})
    next_day = MATCH_DAY + dt.timedelta(days=1)
    return [
        (-9, "NORTH", MATCH_DAY, fetch_times[1], json.dumps({"games": games[:1]})),
        (-8, "NORTH", MATCH_DAY, fetch_times[1], body),
        (-7, "NORTH", MATCH_DAY, fetch_times[2], body[:-9]),
        (-6, "NORTH", MATCH_DAY, fetch_times[2], '{"games": []} <html>'),
        (-5, "NORTH", MATCH_DAY, fetch_times[3], "[]"),
        (
            -4,
            "NORTH",
            next_day,
            fetch_times[0],
            json.dumps({"games": [_make_schedule_entry(73, "BBB", "DDD", "")]}),
        ),
        (-3, "SOUTH", next_day, fetch_times[0], body),
        (-2, "SOUTH", next_day, fetch_times[1], '{"games": {"id": 1}}'),
        (-1, "SOUTH", MATCH_DAY, fetch_times[1], None),
    ]


def _make_game_document_rows(fetch_times: list[dt.datetime]) -> list[tuple]:
    players = [
        {"teamId": 1, "firstName": "Ann", "lastName": {"default": "Åsen"}},
        {"teamId": 1, "firstName": " ", "lastName": {"default": 3}},
        {"teamId": 2, "lastName": "Bo"},
        {"teamId": "2", "firstName": "Cy"},
        {"firstName": "Di"},
        7,
    ]
    landing = {
        "startTimeUTC": "2026-03-08T07:30:00Z",
        "venue": "flat",
        "homeTeam": {"id": 1},
        "awayTeam": {"id": 2},
    }
    game_info = {
        "referees": [None, {"default": "Eve"}],
        "linesmen": "none",
        "homeTeam": {"scratches": players},
    }
    documents = [
        ("71", "landing", 1, json.dumps(landing)),
        ("71", "landing", 0, json.dumps({"venue": {"default": "Stale Hall"}})),
        ("71", "landing", 3, "<html>Try later</html>"),
        ("71", "right_rail", 2, json.dumps({"gameInfo": game_info})),
        ("71", "play_by_play", 0, json.dumps({"rosterSpots": players})),
        *(("72", kind, 0, "{}") for kind in ("landing", "right_rail", "play_by_play")),
        ("73", "right_rail", 0, json.dumps({"gameInfo": game_info})),
        ("73", "play_by_play", 0, json.dumps({"rosterSpots": players})),
    ]
    return [
        (-n, game_id, kind, fetch_times[hour], body)
        for n, (game_id, kind, hour, body) in enumerate(documents, 1)
    ]


def _make_odds_event(home: object, away: object, *points: object) -> dict:
    markets = [
        {"key": "totals", "outcomes": [{"point": point}, {"point": 99}]}
        for point in points
    ]
    ignored_markets = [
        {"key": "spreads", "outcomes": [{"point": 1.5}]},
        {"key": "totals", "outcomes": []},
    ]
    return {
        "home_team": home,
        "away_team": away,
        "bookmakers": [{"key": "bare"}, {"markets": ignored_markets + markets}],
    }


def _make_odds_rows(fetch_times: list[dt.datetime]) -> list[tuple]:
    events = [
        _make_odds_event("AAA", "BBB"),
        _make_odds_event("Twin Name", "Alpha Owls", 5, 6.5, "7", None),
        _make_odds_event("AAA", "BBB", 9),
    ]
    return [
        (
            -6,
            "NORTH",
            MATCH_DAY,
            200,
            fetch_times[1],
            json.dumps([*events, _make_odds_event(None, "BBB", 4), 3]),
        ),
        (-5, "NORTH", MATCH_DAY, 200, fetch_times[0], json.dumps(events[2:])),
        (-4, "NORTH", MATCH_DAY, 500, fetch_times[2], json.dumps(events[2:])),
        (-3, "NORTH", MATCH_DAY, 200, fetch_times[3], json.dumps(events[2])),
        (
            -2,
            "SOUTH",
            MATCH_DAY,
            200,
            fetch_times[3],
            json.dumps([_make_odds_event("AAA", "Alpha Owls", 3.5)]),
        ),
        (-1, "NORTH", dt.date(2026, 2, 10), 200, fetch_times[0], json.dumps(events)),
    ]
