-- uses: played
SELECT game_id, game_date, game_type, season,
       CASE WHEN strftime(game_date, '%m-%d') BETWEEN '09-01' AND '10-10' OR game_type = 1 THEN 'preparation'
            WHEN game_type = 3 THEN 'champion_stage'
            WHEN game_type = 2 AND month(game_date) IN (10, 11) THEN 'early_stage'
            WHEN game_type = 2 AND month(game_date) IN (12, 1, 2) THEN 'mid_stage'
            WHEN game_type = 2 THEN 'late_stage' ELSE 'unknown' END AS tournament_stage
FROM played
