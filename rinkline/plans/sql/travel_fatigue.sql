-- uses: sides, distances
WITH stops AS (
    SELECT *, lag(host, 1, team) OVER w AS origin, coalesce(game_date - lag(game_date) OVER w, 0)::INT AS rest
    FROM sides WINDOW w AS (PARTITION BY team ORDER BY game_no)
), trips AS (
    SELECT stops.*, km, if(game_no = 1, 0, km / 1000 * (1 - least(rest / 7, 1))) AS strain
    FROM stops JOIN distances ON from_team = origin AND to_team = host
), tired AS (
    SELECT t.game_id, t.side, t.team, t.km, t.rest, sum(pow(0.9, t.game_no - e.game_no) * e.strain) AS fatigue
    FROM trips t JOIN trips e ON e.team = t.team AND e.game_no <= t.game_no GROUP BY ALL
)
SELECT game_id, h.team AS home_team, a.team AS away_team, h.km AS home_travel_distance, a.km AS away_travel_distance,
       h.rest AS home_days_since_last_trip, a.rest AS away_days_since_last_trip,
       h.fatigue AS home_travel_fatigue, a.fatigue AS away_travel_fatigue,
       (h.km > 2000)::INT AS home_long_trip, (a.km > 2000)::INT AS away_long_trip
FROM tired h JOIN tired a USING (game_id) WHERE h.side = 'home' AND a.side = 'away'
