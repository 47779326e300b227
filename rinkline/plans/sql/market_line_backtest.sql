-- uses: trends, market_lines
SELECT game_id, total_line, prediction, total_goals,
       CASE sign(prediction - total_line) WHEN 1 THEN 'over' WHEN -1 THEN 'under' END AS pick,
       CASE WHEN pick IS NULL THEN NULL WHEN total_goals = total_line THEN 'return'
            WHEN (total_goals > total_line) = (pick = 'over') THEN 'success' ELSE 'failure' END AS outcome
FROM trends JOIN market_lines USING (team_a, team_b) WHERE odds_date = game_date AND prediction IS NOT NULL
