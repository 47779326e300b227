-- uses: played, usable
SELECT team_a, team_b, count(place) AS n,
       CASE WHEN count(place) < 10 THEN 'tiny' WHEN count(place) < 30 THEN 'small'
            WHEN count(place) < 100 THEN 'medium' ELSE 'large' END AS tier,
       count(*) FILTER (place <= m) AS train_games, count(*) FILTER (place > m) AS test_games,
       min(game_date) FILTER (place <= m) AS train_from, max(game_date) FILTER (place <= m) AS train_to,
       min(game_date) FILTER (place > m) AS test_from, max(game_date) FILTER (place > m) AS test_to,
       arg_min(game_id, place) FILTER (place > m) AS first_test_game
FROM (SELECT DISTINCT team_a, team_b FROM played) LEFT JOIN usable USING (team_a, team_b) GROUP BY team_a, team_b
