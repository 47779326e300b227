WITH details(source_table, game_id, allowed) AS (
    SELECT 'scratches', trim(game_id, ' '), team_type IN ('home', 'away') FROM scratches
    UNION ALL SELECT 'game_period_stats', trim(game_id, ' '), period_type IN ('REG', 'OT', 'SO') FROM game_period_stats
    UNION ALL SELECT 'game_stars', trim(game_id, ' '), star_number IN (1, 2, 3) FROM game_stars
)
SELECT source_table,
       CASE WHEN game_id IS NULL OR game_id = '' THEN 'no_game_id'
            WHEN game_id NOT IN (SELECT trim(game_id, ' ') FROM games) THEN 'unknown_game'
            WHEN NOT allowed THEN 'bad_value' ELSE 'ok' END AS verdict,
       count(*) AS row_count, count(DISTINCT game_id) FILTER (game_id <> '') AS game_count
FROM details GROUP BY 1, 2
