-- Each side's travel, following the team through its games against this opponent only.
-- uses: sides, distances
WITH stops AS (
    SELECT *, lag(host, 1, team) OVER w AS origin, game_date - lag(game_date) OVER w AS rest
    FROM sides WINDOW w AS (PARTITION BY team, opponent ORDER BY meeting_no)
), trips AS (SELECT stops.*, km FROM stops JOIN distances ON from_team = origin AND to_team = host)
SELECT t.game_id, t.side, t.km,
       sum(if(e.meeting_no = 1, 0,
           pow(0.9, t.meeting_no - e.meeting_no) * e.km / 1000 * (1 - least(e.rest / 7, 1)))) AS fatigue
FROM trips t JOIN trips e ON e.team = t.team AND e.opponent = t.opponent AND e.meeting_no <= t.meeting_no
GROUP BY ALL
