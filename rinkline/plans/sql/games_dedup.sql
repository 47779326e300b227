WITH kept AS (
    SELECT trim(game_id, ' ') AS id, game_id AS source_id, count(*) OVER (PARTITION BY id) AS copies,
           game_date, home_team, away_team, home_score, away_score
    FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY game_date NULLS LAST, game_id) = 1
)
SELECT id AS game_id, * EXCLUDE (id),
       if(game_date IS NULL OR home_team IS NULL OR away_team IS NULL, 1,
          count(*) OVER (PARTITION BY game_date, home_team, away_team)) AS same_fixture
FROM kept
