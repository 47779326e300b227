-- uses: odds_bodies
WITH quoted_events AS (
    SELECT doc_id, league, odds_date, fetched_at, unnest(json_extract(j, '$[*]')) AS e,
           generate_subscripts(json_extract(j, '$[*]'), 1)::INT AS event_no
    FROM odds_bodies
), bookmakers AS (
    SELECT *, unnest(json_extract(e, '$.bookmakers[*]')) AS b,
           generate_subscripts(json_extract(e, '$.bookmakers[*]'), 1)::INT AS bookmaker_no
    FROM quoted_events
), markets AS (
    SELECT *, unnest(json_extract(b, '$.markets[*]')) AS m,
           generate_subscripts(json_extract(b, '$.markets[*]'), 1)::INT AS market_no
    FROM bookmakers
)
SELECT doc_id, event_no, bookmaker_no, market_no, league, odds_date, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       if(json_type(e, '$.home_team') = 'VARCHAR', e ->> '$.home_team', NULL) AS home_team,
       if(json_type(e, '$.away_team') = 'VARCHAR', e ->> '$.away_team', NULL) AS away_team,
       if(json_type(b, '$.key') = 'VARCHAR', b ->> '$.key', NULL) AS bookmaker,
       (m ->> '$.outcomes[0].point')::DOUBLE AS line
FROM markets
WHERE (m ->> '$.key') = 'totals' AND json_type(m, '$.outcomes[0].point') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
