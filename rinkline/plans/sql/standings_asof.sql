-- uses: sides
WITH days AS (SELECT DISTINCT league, game_date, season FROM sides JOIN teams USING (team)),
totals AS (
    SELECT t.team, d.game_date, league, conference, division, d.season, count(s.game_id) AS games,
           coalesce(sum(s.points), 0)::BIGINT AS points
    FROM teams t JOIN days d USING (league)
    LEFT JOIN sides s ON s.team = t.team AND s.season = d.season AND s.game_date < d.game_date GROUP BY ALL
)
SELECT team, game_date, league, season, games, points,
       (rank() OVER (PARTITION BY game_date, league ORDER BY points DESC))::INT AS league_position,
       (rank() OVER (PARTITION BY game_date, league, conference ORDER BY points DESC))::INT AS conf_position,
       (rank() OVER (PARTITION BY game_date, league, division ORDER BY points DESC))::INT AS div_position
FROM totals
