-- uses: distances
SELECT a.league, from_team, to_team, km AS distance_km, (km > 2000)::INT AS long_trip
FROM distances JOIN teams a ON a.team = from_team JOIN teams b ON b.team = to_team
WHERE a.league = b.league AND from_team <> to_team
