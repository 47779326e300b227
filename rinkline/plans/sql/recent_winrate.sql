-- uses: recent_games
WITH rates AS (
    SELECT game_id, side, if(count(won) = 5, avg(won::INT), NULL) AS rate FROM recent_games WHERE back <= 5 GROUP BY ALL
)
SELECT game_id, max(rate) FILTER (side = 'home') AS home_winrate, max(rate) FILTER (side = 'away') AS away_winrate
FROM rates GROUP BY game_id
