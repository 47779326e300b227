-- uses: sides
SELECT season, team, league, count(*) AS games, count(*) FILTER (s.points = 2) AS wins,
       count(*) FILTER (s.points = 1) AS draws, count(*) FILTER (s.points = 0) AS losses,
       sum(s.scored)::BIGINT AS scored, sum(s.conceded)::BIGINT AS conceded, sum(s.points)::BIGINT AS points,
       (rank() OVER (PARTITION BY season, league ORDER BY sum(s.points) DESC))::INT AS league_position
FROM sides s JOIN teams USING (team) GROUP BY season, team, league
