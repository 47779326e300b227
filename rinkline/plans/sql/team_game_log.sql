-- uses: sides
SELECT game_id, side, team, opponent, league, conference, division, season, game_date, game_no,
       scored, conceded, points, coach, sog, pim
FROM sides JOIN teams USING (team)
