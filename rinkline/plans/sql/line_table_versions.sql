-- uses: odds_bodies, event_lines
WITH days AS (
    SELECT DISTINCT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day FROM odds_docs
), kept AS (
    SELECT (row_number() OVER (ORDER BY fetch_day))::INT AS version, fetch_day FROM days ORDER BY fetch_day DESC LIMIT 7
), newest AS (
    SELECT version, fetch_day, league, odds_date, first(doc_id ORDER BY fetched_at DESC, doc_id DESC) AS doc_id
    FROM kept JOIN odds_bodies ON make_timestamp(epoch_us(fetched_at))::DATE <= fetch_day
    GROUP BY ALL
)
SELECT version, fetch_day, league, odds_date, event_no, doc_id, home_name AS home_team, away_name AS away_team, quotes,
       line AS total_line
FROM newest JOIN event_lines USING (doc_id, odds_date)
