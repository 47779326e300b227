-- uses: h2h_card, card_values
WITH involved AS (
    SELECT c.team, c.opponent, v.game_date, v.game_id FROM h2h_card c JOIN card_values v ON v.team = c.team
    UNION SELECT c.team, c.opponent, v.game_date, v.game_id FROM h2h_card c JOIN card_values v ON v.team = c.opponent
), recent AS (
    SELECT * FROM involved
    QUALIFY row_number() OVER (PARTITION BY team, opponent ORDER BY game_date DESC, game_id DESC) <= 10
), peaks AS (
    SELECT r.team, r.opponent,
           max(coalesce(COLUMNS('^(goals|sog|hits|pim|plusminus|shooting_efficiency|puck_control|shifts_per_min)$'),
               0)) + 1e-6
    FROM recent r JOIN card_values v USING (game_id) WHERE NOT is_host OR v.team IN (r.team, r.opponent)
    GROUP BY r.team, r.opponent
), scales AS (SELECT * FROM peaks UNPIVOT (scale FOR metric IN (COLUMNS(* EXCLUDE (team, opponent))))),
cells AS (SELECT * FROM h2h_card UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (team, opponent, games)))))
SELECT team, opponent, metric, coalesce(full_name, team) AS team_name, value, scale,
       coalesce(100 * value / scale, value) AS scaled
FROM cells LEFT JOIN scales USING (team, opponent, metric) JOIN teams USING (team)
