WITH codes AS (
    SELECT home_team AS raw_code, true AS is_host, game_date FROM games
    UNION ALL SELECT away_team, false, game_date FROM games
), replaced AS (
    SELECT *, if(old_code IS NULL, raw_code, new_code) AS mapped_code
    FROM codes LEFT JOIN team_aliases ON old_code = raw_code WHERE raw_code IS NOT NULL
)
SELECT raw_code, mapped_code,
       CASE WHEN mapped_code IS NULL THEN 'dropped' WHEN team IS NULL THEN 'unknown'
            WHEN mapped_code <> raw_code THEN 'renamed' ELSE 'current' END AS outcome,
       count(*) FILTER (is_host) AS home_games, count(*) FILTER (NOT is_host) AS away_games,
       min(game_date) AS first_date, max(game_date) AS last_date
FROM replaced LEFT JOIN teams ON team = mapped_code GROUP BY ALL
