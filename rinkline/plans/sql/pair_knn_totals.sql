-- uses: usable
WITH inputs AS (
    SELECT game_id, team_a, team_b, place, m, total_goals,
           coalesce(COLUMNS('^(home|away)_(sog|hits|pim|blockedshots|giveaways|takeaways|powerplay_chances)$'), 0)
    FROM usable WHERE n >= 10
), standardized AS (
    SELECT game_id, team_a, team_b, place, m, total_goals,
           (COLUMNS('^(home|away)_') - avg(if(place <= m, COLUMNS('^(home|away)_'), NULL)) OVER pair)
           / coalesce(nullif(stddev_pop(if(place <= m, COLUMNS('^(home|away)_'), NULL)) OVER pair, 0), 1)
    FROM inputs WINDOW pair AS (PARTITION BY team_a, team_b)
), vectors AS (SELECT *, [UNPACK(COLUMNS('^(home|away)_'))] AS v FROM standardized),
neighbours AS (
    SELECT t.game_id, team_a, team_b, t.total_goals, e.game_id AS near_id, e.total_goals AS near_total, e.place,
           round(list_sum(list_transform(list_zip(t.v, e.v), lambda two: abs(two[1] - two[2]))), 9) AS distance
    FROM vectors t JOIN vectors e USING (team_a, team_b) WHERE t.place > t.m AND e.place <= e.m
), closest AS (SELECT * FROM neighbours QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY distance, place) <= 7)
SELECT game_id, team_a, team_b, total_goals,
       if(min(distance) = 0, avg(near_total) FILTER (distance = 0),
           sum(near_total / distance) / sum(1 / distance)) AS prediction,
       first(near_id ORDER BY distance, place) AS nearest_game
FROM closest GROUP BY ALL
