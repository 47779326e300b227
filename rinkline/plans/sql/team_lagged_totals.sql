-- uses: played, sides
WITH lagged AS (
    SELECT game_id, side, total_goals,
           coalesce(lag(total_goals) OVER w, if(lead(game_id) OVER w IS NULL, NULL, total_goals),
                    (SELECT avg(total_goals) FROM played)) AS previous
    FROM sides WINDOW w AS (PARTITION BY team ORDER BY game_no)
)
SELECT game_id, total_goals, max(previous) FILTER (side = 'home') AS home_lagged_total,
       max(previous) FILTER (side = 'away') AS away_lagged_total
FROM lagged GROUP BY ALL
