-- uses: odds_quotes
SELECT doc_id, event_no, odds_date, fetched_at, home_team AS home_name, away_team AS away_name,
       count(*)::INT AS quotes, median(line) AS line
FROM odds_quotes GROUP BY ALL
