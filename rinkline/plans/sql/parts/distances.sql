-- Kilometres between every two teams by Vincenty's formulae, which are good to a fraction of a millimetre.
WITH RECURSIVE places AS (
    SELECT team, 1 / 298.257223563::DOUBLE AS f, coalesce(NOT isnan(lat + lon), false) AS located,
           atan((1 - f) * tan(radians(if(located, lat, 0)))) AS u, radians(if(located, lon, 0)) AS east
    FROM teams
), steps(from_team, to_team, f, u1, u2, apart, step, angle, km) AS (
    SELECT a.team, b.team, a.f, a.u, b.u, b.east - a.east, 0, b.east - a.east, 0::DOUBLE FROM places a, places b
    UNION ALL
    SELECT from_team, to_team, f, u1, u2, apart, step + 1,
           apart + (1 - c) * f * sin_az * (arc + c * sin_arc * (mid + c * cos_arc * (2 * mid * mid - 1))),
           6378.137 * (1 - f) * big_a * (arc - big_b * sin_arc * (mid + big_b / 4 * (cos_arc * (2 * mid * mid - 1)
               - big_b / 6 * mid * (4 * sin_arc * sin_arc - 3) * (4 * mid * mid - 3))))
    FROM (
        SELECT *, if(cos2_az = 0, 0, cos_arc - 2 * sin(u1) * sin(u2) / cos2_az) AS mid,
               f / 16 * cos2_az * (4 + f * (4 - 3 * cos2_az)) AS c,
               cos2_az * (1 / pow(1 - f, 2) - 1) AS v,
               1 + v / 16384 * (4096 + v * (-768 + v * (320 - 175 * v))) AS big_a,
               v / 1024 * (256 + v * (-128 + v * (74 - 47 * v))) AS big_b
        FROM (
            SELECT *, atan2(sin_arc, cos_arc) AS arc,
                   if(sin_arc = 0, 0, cos(u1) * cos(u2) * sin(angle) / sin_arc) AS sin_az,
                   1 - sin_az * sin_az AS cos2_az
            FROM (
                SELECT *, sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(angle) AS cos_arc,
                       sqrt(pow(cos(u2) * sin(angle), 2)
                            + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(angle), 2)) AS sin_arc
                FROM steps WHERE step < 10
            )
        )
    )
)
SELECT from_team, to_team, km FROM steps WHERE step = 10
