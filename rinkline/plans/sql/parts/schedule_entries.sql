WITH documents AS (
    SELECT *, row_number() OVER (PARTITION BY league, schedule_date ORDER BY fetched_at DESC,
               doc_id DESC) = 1 AS is_newest
    FROM (SELECT *, try_cast(body AS JSON) AS j FROM schedule_docs) WHERE json_type(j) = 'OBJECT'
), entries AS (
    SELECT *, unnest(games) AS g, generate_subscripts(games, 1)::INT AS position
    FROM (SELECT *, json_extract(j, '$.games[*]') AS games FROM documents)
)
SELECT doc_id, league, schedule_date, fetched_at, is_newest, position,
       if(json_type(g, '$.id') LIKE '%INT', g ->> '$.id', NULL) AS game_id,
       if(json_type(g, '$.gameType') LIKE '%INT', g ->> '$.gameType', NULL)::INT AS game_type,
       if(json_type(g, '$.homeTeam.abbrev') = 'VARCHAR', g ->> '$.homeTeam.abbrev', NULL) AS home_team,
       if(json_type(g, '$.awayTeam.abbrev') = 'VARCHAR', g ->> '$.awayTeam.abbrev', NULL) AS away_team,
       try_strptime(g ->> '$.startTimeUTC', '%Y-%m-%dT%H:%M:%SZ') AS start_utc,
       if(json_type(g, '$.season') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN'), g ->> '$.season', NULL) AS season
FROM entries
