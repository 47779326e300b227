-- uses: played, recent_games
WITH ranges AS (
    SELECT game_id, side,
           coalesce(max(total_goals) - min(total_goals),
               (SELECT max(total_goals) - min(total_goals) FROM played)) AS spread
    FROM recent_games GROUP BY game_id, side
)
SELECT game_id, max(spread) FILTER (side = 'home') AS home_team_goals_range_last,
       max(spread) FILTER (side = 'away') AS away_team_goals_range_last, sum(spread)::INT AS combined_goals_range
FROM ranges GROUP BY game_id
