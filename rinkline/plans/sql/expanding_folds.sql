-- uses: usable
WITH folded AS (
    SELECT team_a, team_b, game_id, place, total_goals, fold::INT AS fold, m // 6 AS check_games,
           m - (6 - fold) * check_games AS fit_games,
           avg(if(place <= fit_games, total_goals, NULL)) OVER (PARTITION BY team_a, team_b, fold) AS fitted
    FROM usable, range(1, 6) AS folds(fold) WHERE n >= 10
)
SELECT team_a, team_b, fold, fit_games, check_games, arg_min(game_id, place) AS first_check_game,
       arg_max(game_id, place) AS last_check_game, avg(abs(total_goals - fitted)) AS mean_mae
FROM folded WHERE place - fit_games BETWEEN 1 AND check_games GROUP BY ALL
