-- uses: sides, travel_fatigue
SELECT team, game_no AS games, game_id AS last_game_id, game_date AS last_date, host AS last_host,
       if(side = 'home', home_travel_fatigue, away_travel_fatigue) AS fatigue
FROM sides JOIN travel_fatigue USING (game_id) QUALIFY game_no = max(game_no) OVER (PARTITION BY team)
