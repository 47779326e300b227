-- uses: event_lines
WITH named AS (
    SELECT *,
           coalesce((SELECT team FROM teams WHERE team = home_name),
               (SELECT min(team) FROM teams WHERE full_name = home_name)) AS h,
           coalesce((SELECT team FROM teams WHERE team = away_name),
               (SELECT min(team) FROM teams WHERE full_name = away_name)) AS a
    FROM event_lines
), snapshots AS (
    SELECT *, least(h, a) AS team_a, greatest(h, a) AS team_b FROM named WHERE h <> a
    QUALIFY row_number() OVER (PARTITION BY doc_id, team_a, team_b ORDER BY event_no) = 1
)
SELECT odds_date, team_a, team_b, count(*) AS snapshots, first(line ORDER BY fetched_at, doc_id) AS opening_line,
       last(line ORDER BY fetched_at, doc_id) AS latest_line, min(line) AS low_line, max(line) AS high_line
FROM snapshots GROUP BY ALL
