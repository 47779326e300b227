-- uses: requests, sides
WITH met AS (SELECT team AS home_team, opponent AS away_team, count(*) AS games FROM sides GROUP BY ALL)
SELECT request_id, home_team, away_team, match_date,
       CASE WHEN match_date IS NULL THEN 'bad_date' WHEN h.team IS NULL OR a.team IS NULL THEN 'unknown_team'
            WHEN games IS NULL THEN 'no_history' ELSE 'ok' END AS status,
       coalesce(games, 0) AS meetings, coalesce(h.venue, 'Unknown') AS venue,
       coalesce(h.conference, 'Unknown') AS home_conference, coalesce(a.conference, 'Unknown') AS away_conference,
       coalesce(h.division, 'Unknown') AS home_division, coalesce(a.division, 'Unknown') AS away_division
FROM requests LEFT JOIN met USING (home_team, away_team)
LEFT JOIN teams h ON h.team = home_team LEFT JOIN teams a ON a.team = away_team
