-- uses: sides
WITH flagged AS (SELECT *, strftime(game_date, '%Y-%m') = '2025-11' OR year(game_date) >= 2026 AS merged FROM sides),
states AS (
    SELECT *, (game_date - lag(game_date, 1, game_date) OVER w)::INT AS rest,
           if(row_number() OVER w > 5, avg((points = 2)::INT) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
               NULL) AS rate
    FROM flagged, (VALUES (true), (false)) AS stages(is_final) WHERE is_final OR NOT merged
    WINDOW w AS (PARTITION BY is_final, team ORDER BY game_no)
), form AS (
    SELECT is_final, game_id, side, team, game_date, rest AS days_since_last_trip,
           first_value(rate) OVER (PARTITION BY is_final, team, game_date ORDER BY game_no) AS winrate,
           (sum(points) OVER (PARTITION BY is_final, team, season ORDER BY game_date)
            - sum(points) OVER (PARTITION BY is_final, team, game_date))::BIGINT AS season_points
    FROM states
)
SELECT f.* EXCLUDE (is_final),
       CASE WHEN b.game_id IS NULL THEN 'inserted'
            WHEN f.days_since_last_trip = b.days_since_last_trip AND f.winrate IS NOT DISTINCT FROM b.winrate
                 AND f.season_points = b.season_points THEN 'unchanged' ELSE 'updated' END AS action
FROM form f LEFT JOIN form b ON b.game_id = f.game_id AND b.side = f.side AND NOT b.is_final WHERE f.is_final
