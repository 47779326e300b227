SELECT trim(game_id, ' ') AS game_id,
       (count(DISTINCT player_name) FILTER (team_type = 'home'))::INT AS home_scratch_count,
       (count(DISTINCT player_name) FILTER (team_type = 'away'))::INT AS away_scratch_count
FROM scratches WHERE game_id IS NOT NULL AND player_name IS NOT NULL AND team_type IN ('home', 'away') GROUP BY 1
