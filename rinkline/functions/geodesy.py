"""Geodesic distance on the WGS-84 ellipsoid, as a single column expression.

A geodesic maps to a great circle on Bessel's auxiliary sphere, where the longitude difference is slightly larger than
on the ellipsoid. A bounded iteration solves for the spherical longitude difference, and series expansions give the
longitude correction and the distance to about a micrometre (Karney, Algorithms for geodesics, 2013, equations 15 to 18
and 23 to 25).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rinkline.functions.binding import bind_variables

# WGS-84 ellipsoid parameters.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

_POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
_SECOND_ECCENTRICITY_SQUARED = 1 / (1 - FLATTENING) ** 2 - 1
_THIRD_FLATTENING = FLATTENING / (2 - FLATTENING)

# Karney's series coefficients for the distance and the longitude correction: the scale factor, then each harmonic, as
# polynomials in epsilon with the lowest power first.
_DISTANCE_SERIES = (
    (1, 0, 1 / 4, 0, 1 / 64),
    (0, -1 / 2, 0, 3 / 16),
    (0, 0, -1 / 16, 0, 1 / 32),
    (0, 0, 0, -1 / 48),
    (0, 0, 0, 0, -5 / 512),
)
_LONGITUDE_SERIES = (
    (
        1,
        (_THIRD_FLATTENING - 1) / 2,
        (3 * _THIRD_FLATTENING**2 - _THIRD_FLATTENING - 2) / 8,
        -(3 * _THIRD_FLATTENING + 1) / 16,
        -3 / 64,
    ),
    (0, (1 - _THIRD_FLATTENING) / 4, 1 / 8, 3 * (1 + _THIRD_FLATTENING) / 64),
    (0, 0, (2 - 3 * _THIRD_FLATTENING) / 32, 3 / 64),
    (0, 0, 0, 5 / 192),
)

# Fixed-point iteration converges within this many steps unless the points are nearly antipodal, i.e. the cosine of
# their arc is below this threshold.
_PLAIN_STEPS, _OPPOSITE_COSINE = 14, -0.99
# Nearly antipodal points use bisection. Every azimuth gives a great circle between antipodes, so the final steps solve
# for the azimuth.
_HALVINGS, _BEARING_STEPS = 54, 6


def distance_km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> Column:
    """Return the geodesic distance between two points in degrees. Symmetric, and exactly 0 for identical points."""
    latitudes = (f"if({from_lat} {op} {to_lat}, {from_lat}, {to_lat})" for op in "<>")
    reduced_lats = (
        f"atan({1 - FLATTENING!r}D * tan(radians({latitude})))"
        for latitude in latitudes
    )
    lon_diff = f"(abs({to_lon} - {from_lon}) % 360)"
    endpoints = _named_struct_sql(
        sin1="sin(reduced[0])",
        cos1="cos(reduced[0])",
        sin2="sin(reduced[1])",
        cos2="cos(reduced[1])",
        longitude=f"radians(least({lon_diff}, 360 - {lon_diff}))",
    )
    zero_fields = dict.fromkeys(("lead", "arc", "start", "eps", "rest"), "0D")
    initial_state = _named_struct_sql(
        angle="ends.longitude",
        stride="if(is_opposite, pi() - ends.longitude, 1)",
        **zero_fields,
    )
    length = f"path.rest + {_POLAR_RADIUS_KM!r}D / (1 - path.eps) * {_integral_sql(_DISTANCE_SERIES, 'path', 'path.eps')}"
    solver_sql = f"""aggregate(
        sequence(1, if(is_opposite, {_HALVINGS + _BEARING_STEPS}, {_PLAIN_STEPS})), {initial_state},
        (path, step) -> if(is_opposite OR path.stride > 2e-8D * path.arc, {_iteration_sql()}, path), path -> {length})"""
    is_antipodal = f"ends.sin1 * ends.sin2 + ends.cos1 * ends.cos2 * cos(ends.longitude) < {_OPPOSITE_COSINE}D"
    distance = bind_variables(
        solver_sql,
        reduced=f"array({', '.join(reduced_lats)})",
        ends=endpoints,
        is_opposite=is_antipodal,
    )
    coord_diff = f"abs({to_lat} - {from_lat}) + abs({to_lon} - {from_lon})"
    return F.expr(f"if({coord_diff} > 0, {distance}, {coord_diff})")


def _iteration_sql() -> str:
    """Build the SQL for one solver step: evaluate the great circle spanning `path.angle`, then refine that angle.

    `stride` is the step size, `bearing` is the sine of the azimuth at the equator, and `lead` is the longitude
    correction per unit of `bearing`. `rest` is the residual distance from Clairaut's relation, so the angle does not
    need to converge to full precision.
    """
    target_angle = "ends.longitude + circle.bearing * lead"
    bisection_angle = f"path.angle + if(step < {_HALVINGS}, if(path.angle > {target_angle}, -0.5D, 0.5D) * path.stride, 0)"
    fixed_point_angle = (
        "ends.longitude / (1 - circle.bearing * lead / greatest(path.angle, 1e-300D))"
    )
    next_state = _named_struct_sql(
        angle=f"if(is_opposite, least({bisection_angle}, pi()), {fixed_point_angle})",
        stride=f"if(is_opposite, path.stride / 2, abs({target_angle} - path.angle))",
        lead="lead",
        arc="circle.arc",
        start="circle.start",
        eps="eps",
        rest=f"{EQUATORIAL_RADIUS_KM}D * circle.bearing * ({target_angle} - path.angle)",
    )
    sin_arc = "sqrt(heading.east * heading.east + heading.north * heading.north)"
    k_squared = (
        f"{_SECOND_ECCENTRICITY_SQUARED!r}D * (1 - circle.bearing * circle.bearing)"
    )
    return bind_variables(
        next_state,
        heading=_named_struct_sql(
            east="ends.cos2 * sin(path.angle)",
            north="ends.cos1 * ends.sin2 - ends.sin1 * ends.cos2 * cos(path.angle)",
        ),
        circle=_named_struct_sql(
            arc=f"atan2({sin_arc}, ends.sin1 * ends.sin2 + ends.cos1 * ends.cos2 * cos(path.angle))",
            start=f"atan2(ends.sin1 * {sin_arc}, ends.cos1 * heading.north)",
            bearing=f"""if(step > {_HALVINGS}, least((path.angle - ends.longitude) / path.lead, 1),
                ends.cos1 * heading.east / greatest({sin_arc}, 1e-300D))""",
        ),
        eps=f"1 - 2 / (1 + sqrt(1 + {k_squared}))",
        lead=f"{FLATTENING!r}D * {_integral_sql(_LONGITUDE_SERIES, 'circle', 'eps')}",
    )


def _integral_sql(series: tuple[tuple[float, ...], ...], circle: str, eps: str) -> str:
    """Build the SQL for a series integral over `circle.arc`, beginning `circle.start` past the equator crossing."""

    def polynomial_sql(coefficients: tuple[float, ...]) -> str:
        terms = (
            f"{float(value)!r}D" + f" * {eps}" * power
            for power, value in enumerate(coefficients)
            if value
        )
        return f"({' + '.join(terms)})"

    harmonics = (
        f"2 * {polynomial_sql(coefficients)} * cos({k} * (2 * {circle}.start + {circle}.arc)) * sin({k} * {circle}.arc)"
        for k, coefficients in enumerate(series[1:], 1)
    )
    return f"{polynomial_sql(series[0])} * ({circle}.arc + {' + '.join(harmonics)})"


def _named_struct_sql(**fields: str) -> str:
    return f"named_struct({', '.join(f'{name!r}, {value}' for name, value in fields.items())})"
