-- All games under their current team codes.
SELECT g.* REPLACE (if(h.old_code IS NULL, g.home_team, h.new_code) AS home_team,
                    if(a.old_code IS NULL, g.away_team, a.new_code) AS away_team),
       home_score + away_score AS total_goals,
       year(game_date - INTERVAL 8 MONTH) || '-' || year(game_date + INTERVAL 4 MONTH) AS season
FROM games g
LEFT JOIN team_aliases h ON h.old_code = g.home_team
LEFT JOIN team_aliases a ON a.old_code = g.away_team
