-- uses: sides, played
SELECT team AS home_team, opponent AS away_team, count(*) AS meetings, count(*) FILTER (side = 'home') AS hosted,
       round_even(100 * sum(s.total_goals) / count(*), 0) / 100 AS mean_total,
       min(s.game_date) FILTER (side = 'home' AND game_type = 2) AS first_regular,
       max(s.game_date) FILTER (side = 'home' AND game_type = 2) AS last_regular
FROM sides s JOIN played USING (game_id) GROUP BY team, opponent
