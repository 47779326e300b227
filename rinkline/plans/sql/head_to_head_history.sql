-- uses: played
SELECT game_id, team_a, team_b, meeting_no, game_date, home_team,
       CASE sign(home_score - away_score) WHEN 1 THEN home_team WHEN -1 THEN away_team ELSE 'Tie' END AS winner,
       total_goals, home_score - away_score AS goal_difference,
       lag(home_score - away_score, 1, 0) OVER w AS lagged_goal_difference,
       lag(total_goals, 1, total_goals) OVER w AS lagged_total_goals
FROM played WINDOW w AS (PARTITION BY team_a, team_b ORDER BY meeting_no)
