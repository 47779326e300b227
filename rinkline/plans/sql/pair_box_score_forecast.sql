-- uses: box_values
WITH series AS (
    SELECT team_a, team_b, feature, list({'x': x, 'p': 1::DOUBLE} ORDER BY meeting_no) AS xs
    FROM box_values WHERE meeting_no > meetings - 10 GROUP BY ALL
), levels AS (
    SELECT *, list_reduce(xs, lambda s, y: {'x': s.x + s.p / (s.p + 1) * (y.x - s.x), 'p': s.p / (s.p + 1) + 0.1},
               xs[1]).x AS level
    FROM series
)
SELECT team_a, team_b, feature,
       if(regexp_matches(feature, '(toi|pctg|control_total)$'), level, round_even(round(level, 9), 0)) AS next_value,
       xs[-1].x AS last_value
FROM levels
