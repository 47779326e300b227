-- Each played game as its host and as its guest saw it, numbered within the team.
-- uses: played
SELECT *, (1 + sign(scored - conceded))::INT AS points,
       row_number() OVER (PARTITION BY team ORDER BY game_date, game_id) AS game_no
FROM (
    SELECT game_id, game_date, season, team_a, team_b, meeting_no, meetings, total_goals, home_team AS host,
           'home' AS side, home_team AS team, away_team AS opponent, home_score AS scored, away_score AS conceded,
           home_coach AS coach, home_sog AS sog, home_pim AS pim
    FROM played
    UNION ALL
    SELECT game_id, game_date, season, team_a, team_b, meeting_no, meetings, total_goals, home_team,
           'away', away_team, home_team, away_score, home_score, away_coach, away_sog, away_pim
    FROM played
)
