import datetime as dt
import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkline.functions import calendar, json_values, numeric, tiers
from rinkline.functions.geodesy import EQUATORIAL_RADIUS_KM, distance_km
from rinkline.functions.kalman import final_levels
from rinkline.sources.storage import create_local_dataframe
from tests.made_up import parse_date


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over values loaded into column `x`."""

    def evaluate_expression(expression, data_type, values):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return [result for (result,) in df.select(expression(F.col("x"))).collect()]

    return evaluate_expression


@pytest.fixture
def geodesic_km(spark):
    """Return a function that computes distances in km from arrays of coordinates in degrees."""

    def compute_distances(*coordinates):
        routes = create_local_dataframe(
            spark,
            np.transpose(coordinates).tolist(),
            "a double, b double, c double, d double",
        )
        return np.array(routes.select(distance_km(*routes.columns)).collect()).ravel()

    return compute_distances


def test_season_starts_on_september_first(evaluate):
    dates = [parse_date("2022-08-31"), parse_date("2022-09-01"), None]
    assert evaluate(calendar.season_label, "date", dates) == [
        "2021-2022",
        "2022-2023",
        None,
    ]


@pytest.mark.parametrize(
    ("game_type", "after_preparation"),
    [
        (1, ["preparation"] * 5),
        (2, ["early_stage", "early_stage", "mid_stage", "mid_stage", "late_stage"]),
        (3, ["champion_stage"] * 5),
        (None, ["unknown"] * 5),
    ],
)
def test_tournament_stage_boundaries(evaluate, game_type, after_preparation):
    dates = [
        parse_date(f"2023-{month_day}")
        for month_day in ("09-30", "10-10", "10-11", "11-30", "12-01", "02-28", "03-01")
    ]
    stages = evaluate(
        lambda date: calendar.tournament_stage(date, F.lit(game_type)), "date", dates
    )
    assert stages == ["preparation"] * 2 + after_preparation


def test_date_parsing_requires_exact_format_and_valid_date(evaluate):
    valid = {
        "2024-02-29": parse_date("2024-02-29"),
        "31.12.68": parse_date("2068-12-31"),
        "01.01.69": parse_date("1969-01-01"),
    }
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-09T00",
        "1.1.24",
        "31.04.24",
        "0000-01-01",
        "2024-02-09\n",
        "",
        None,
    ]
    assert evaluate(calendar.typed_date, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_local_times_respect_daylight_saving(evaluate):
    start_times = [
        "2026-03-08T06:59:00Z",
        "2026-03-08T07:00:00Z",
        "2026-03-08T09:00:00+02:00",
        "2026-03-08",
        "TBD",
        "",
    ]
    local_times = evaluate(
        lambda x: calendar.format_local_time(
            calendar.parse_utc_timestamp(x), "America/New_York"
        ),
        "string",
        start_times,
    )
    assert local_times == ["01:59", "03:00", "03:00", None, None, None]


def test_utc_date_ignores_session_time_zone(evaluate):
    timestamps = [dt.datetime(2026, 1, 5, 23, 30, tzinfo=dt.UTC)]
    assert evaluate(
        lambda x: calendar.to_local_timestamp(x).cast("date"), "timestamp", timestamps
    ) == [parse_date("2026-01-05")]


def test_rounds_half_to_even_despite_floating_point_error(evaluate):
    values = [2.5, 3.5, 2.5 + 1e-13, 3.5 - 1e-13, 2.500001, -0.5, None]
    assert evaluate(numeric.nearest_integer, "double", values) == [
        2,
        4,
        2,
        4,
        3,
        0,
        None,
    ]
    assert evaluate(
        lambda x: numeric.rounded_ratio(x, F.lit(200), 2), "int", [1001, 1003, 1005]
    ) == [5.0, 5.02, 5.02]


def test_normal_cdf_is_accurate(evaluate):
    points = [*np.linspace(-9, 9, 145), -1e300, 1e300]
    expected = [*map(NormalDist().cdf, points), None]
    assert evaluate(numeric.normal_cdf, "double", [*points, None]) == pytest.approx(
        expected, abs=1e-14
    )


def test_median_averages_middle_values_for_even_length(evaluate):
    arrays = [[1.0], [1.0, 2.0], [1.0, 2.0, 9.0], []]
    assert evaluate(numeric.sorted_median, "array<double>", arrays) == [1, 1.5, 2, None]


def test_training_sizes_and_tiers(evaluate):
    game_counts = [0, 1, 3, 5, 6, 9, 10, 29, 30, 99, 100]
    assert evaluate(tiers.training_size, "bigint", game_counts) == [
        0,
        0,
        2,
        4,
        5,
        8,
        9,
        26,
        25,
        84,
        80,
    ]
    assert evaluate(tiers.size_tier, "bigint", game_counts[5:]) == [
        "tiny",
        "small",
        "small",
        "medium",
        "medium",
        "large",
    ]
    assert tiers.fold_boundaries(26) == [6, 10, 14, 18, 22, 26]


def test_kalman_final_levels_for_multiple_series(evaluate):
    (levels,) = evaluate(
        final_levels,
        "array<array<double>>",
        [[[2.0, 7.0], [4.0, 7.0], [4.0, 7.0], [8.0, 7.0]]],
    )
    assert levels == pytest.approx([4.59118, 7.0])


def test_parse_document_rejects_malformed_json(evaluate):
    # Synthetic malformed response bodies.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": [1]}]',
        "{'a': 1}",
        '{"a": NaN}',
        "<html>",
        "",
        None,
    ]
    parsed = evaluate(
        lambda x: json_values.parse_document(x).isNotNull(),
        "string",
        [' {"a": 1}\n', *malformed],
    )
    assert parsed == [True] + [False] * len(malformed)


def test_json_accessors_return_null_on_type_mismatch(evaluate):
    bodies = [
        '"7"',
        "7",
        "7.5",
        "true",
        "null",
        "[7]",
        '{"default": "x"}',
        "9007199254740993",
    ]

    def extract(accessor):
        return evaluate(
            lambda x: accessor(json_values.parse_document(x)), "string", bodies
        )

    assert extract(json_values.text) == ["7", None, None, None, None, None, None, None]
    assert extract(json_values.localized_text) == [
        "7",
        None,
        None,
        None,
        None,
        None,
        "x",
        None,
    ]
    assert extract(json_values.number) == [
        None,
        7,
        7.5,
        None,
        None,
        None,
        None,
        2.0**53,
    ]
    assert extract(lambda value: json_values.number(value, "bigint")) == [
        None,
        7,
        None,
        None,
        None,
        None,
        None,
        2**53 + 1,
    ]


@pytest.mark.parametrize(
    ("route", "km"),
    [
        ((0, 0, 0, 90), EQUATORIAL_RADIUS_KM * math.pi / 2),
        ((0, 179.5, 0, -179.5), EQUATORIAL_RADIUS_KM * math.pi / 180),
        ((0, 0, 90, 0), 10001.965729313),
        ((0, 0, 0, 180), 20003.931458625),
        ((-35, 10, 35, -170), 20003.931458625),
        # The worked examples in Karney, Algorithms for geodesics (2013).
        ((40, 0, 41.79331020506, 137.84490004377), 10000.0),
        ((-30.12345, 0, -30.12344, 0.00005), 0.004944208),
        ((-30, 0, 29.9, 179.8), 19989.832827610),
    ],
)
def test_geodesic_distance_matches_published_values(geodesic_km, route, km):
    assert geodesic_km(*np.array(route, float)[:, None])[0] == pytest.approx(
        km, abs=2e-9
    )


def test_geodesic_distance_satisfies_metric_axioms(geodesic_km):
    rng = np.random.default_rng(1)
    origin = rng.uniform(-90, 90, 3000), rng.uniform(-180, 180, 3000)
    jitter = rng.normal(0, 0.3, (2, 3000)) * (rng.random((2, 3000)) < 0.8)
    near_antipode = np.clip(jitter[0] - origin[0], -90, 90), origin[1] + 180 + jitter[1]
    neighbor = near_antipode[0] * 0.99999, near_antipode[1] + 0.001
    distances = geodesic_km(*origin, *near_antipode)
    assert (geodesic_km(*origin, *origin) == 0).all()
    assert (distances == geodesic_km(*near_antipode, *origin)).all()
    assert (
        np.abs(distances - geodesic_km(*origin, *neighbor))
        <= geodesic_km(*near_antipode, *neighbor) + 1e-8
    ).all()
