-- uses: known
WITH counted AS (SELECT home_team, away_team FROM known WHERE home_team <> away_team),
met AS (
    SELECT team, opponent, count(*) AS games
    FROM (SELECT home_team AS team, away_team AS opponent FROM counted UNION ALL SELECT away_team, home_team
        FROM counted)
    GROUP BY ALL
), sums AS (SELECT team, coalesce(sum(games), 0)::BIGINT AS games FROM teams LEFT JOIN met USING (team) GROUP BY team)
SELECT 'cell' AS level, a.team, b.team AS opponent, coalesce(games, 0) AS games
FROM teams a JOIN teams b ON a.team <> b.team LEFT JOIN met ON met.team = a.team AND met.opponent = b.team
WHERE a.league = b.league OR games > 0
UNION ALL SELECT 'row_total', team, 'Total', games FROM sums
UNION ALL SELECT 'column_total', 'Total', team, games FROM sums
UNION ALL SELECT 'grand_total', 'Total', 'Total', count(*) FROM counted
