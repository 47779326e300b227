-- Played games, numbered within their pair.
-- uses: known
SELECT *, row_number() OVER (PARTITION BY team_a, team_b ORDER BY game_date, game_id) AS meeting_no,
       count(*) OVER (PARTITION BY team_a, team_b) AS meetings
FROM (SELECT *, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b FROM known)
WHERE game_date IS NOT NULL AND total_goals IS NOT NULL AND home_team <> away_team
