-- uses: well_formed, sides
WITH dated AS (SELECT *, make_date(year(match_date - INTERVAL 8 MONTH), 9, 1) AS season_start FROM well_formed),
earlier AS (
    SELECT request_id, opponent IN (home_team, away_team) AS is_meeting
    FROM (SELECT *, unnest([home_team, away_team]) AS team FROM dated) JOIN sides USING (team)
    WHERE game_date >= season_start AND game_date < match_date
)
SELECT request_id, match_date, season_start,
       request_id NOT IN (SELECT request_id FROM earlier WHERE is_meeting) AS first_meeting,
       request_id NOT IN (SELECT request_id FROM earlier) AS first_game
FROM dated
