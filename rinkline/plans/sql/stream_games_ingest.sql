-- uses: mapped, known
SELECT game_id,
       CASE WHEN home_team IS NULL OR away_team IS NULL THEN 'no_team'
            WHEN game_id IN (SELECT game_id FROM known) THEN 'kept' ELSE 'unknown_team' END AS status,
       home_team, away_team, game_date, season, total_goals
FROM mapped
