-- uses: known, standings_same_day
WITH placed AS (
    SELECT g.game_id, ht.conference AS home_conference, vt.conference AS away_conference,
           ht.division AS home_division, vt.division AS away_division,
           h.league_position AS home_league_position, a.league_position AS away_league_position,
           h.conf_position AS home_conf_position, a.conf_position AS away_conf_position,
           h.div_position AS home_div_position, a.div_position AS away_div_position,
           coalesce(max(greatest(h.league_position, a.league_position)) OVER (), 0) + 1 AS worst
    FROM known g JOIN teams ht ON ht.team = home_team JOIN teams vt ON vt.team = away_team
    LEFT JOIN standings_same_day h ON h.team = home_team AND h.game_date = g.game_date
    LEFT JOIN standings_same_day a ON a.team = away_team AND a.game_date = g.game_date
)
SELECT game_id, COLUMNS('_(conference|division)$'), coalesce(COLUMNS('_position$'), worst) FROM placed
