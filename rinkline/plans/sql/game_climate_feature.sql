-- uses: played, daily_weather
WITH usual AS (
    SELECT game_id, home_team, avg(temp) AS temp FROM played
    LEFT JOIN daily_weather ON team = home_team AND strftime(obs_date, '%m-%d') = strftime(game_date, '%m-%d')
    GROUP BY ALL
)
SELECT game_id, home_team, coalesce(temp, avg(temp) OVER ()) AS home_arena_avg_temp, temp IS NULL AS filled FROM usual
