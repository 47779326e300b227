-- The line of each date and pair in the newest documents.
-- uses: odds_bodies, event_lines
WITH newest AS (
    SELECT first(doc_id ORDER BY fetched_at DESC, doc_id DESC) AS doc_id FROM odds_bodies GROUP BY league, odds_date
)
SELECT odds_date, least(h.team, a.team) AS team_a, greatest(h.team, a.team) AS team_b, quotes, line AS total_line
FROM event_lines JOIN newest USING (doc_id)
JOIN teams h ON home_name IN (h.team, h.full_name)
JOIN teams a ON away_name IN (a.team, a.full_name)
QUALIFY row_number() OVER (PARTITION BY odds_date, team_a, team_b ORDER BY doc_id, event_no) = 1
