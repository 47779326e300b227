-- The Kalman level after each meeting, and the prediction before it.
-- uses: played
WITH RECURSIVE levels(team_a, team_b, meeting_no, trend, p) AS (
    SELECT team_a, team_b, 0::BIGINT, total_goals::DOUBLE, 1::DOUBLE FROM played WHERE meeting_no = 1
    UNION ALL
    SELECT g.team_a, g.team_b, g.meeting_no, trend + p / (p + 1) * (total_goals - trend), p / (p + 1) + 0.1
    FROM levels l JOIN played g ON g.team_a = l.team_a AND g.team_b = l.team_b AND g.meeting_no = l.meeting_no + 1
), forecasts AS (
    SELECT game_id, game_date, season, team_a, team_b, meeting_no, meetings, total_goals, trend,
           round_even(round(trend, 9), 0)::INT AS forecast
    FROM played JOIN levels USING (team_a, team_b, meeting_no)
)
SELECT *, lag(forecast) OVER (PARTITION BY team_a, team_b ORDER BY meeting_no) AS prediction FROM forecasts
