-- uses: sides
WITH counted AS (
    SELECT * FROM sides QUALIFY row_number() OVER (PARTITION BY team, game_date ORDER BY side DESC, game_id) = 1
), totals AS (SELECT *, (sum(points) OVER (PARTITION BY team, season ORDER BY game_date))::BIGINT AS cum_points
    FROM counted)
SELECT team, game_date, season, game_id, points, cum_points,
       (rank() OVER (PARTITION BY game_date, league ORDER BY cum_points DESC))::INT AS league_position,
       (rank() OVER (PARTITION BY game_date, league, conference ORDER BY cum_points DESC))::INT AS conf_position,
       (rank() OVER (PARTITION BY game_date, league, division ORDER BY cum_points DESC))::INT AS div_position
FROM totals JOIN teams USING (team)
