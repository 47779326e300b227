-- uses: trends, trend_holdout_errors
WITH points AS (
    SELECT team_a, team_b, meetings, meeting_no AS point, game_id, total_goals, trend, prediction FROM trends
    UNION ALL
    SELECT team_a, team_b, meetings, meeting_no + 1, NULL, NULL, NULL, forecast FROM trends WHERE meeting_no = meetings
)
SELECT team_a, team_b, point, game_id,
       CASE WHEN point > meetings THEN 'next' WHEN meetings < 10 THEN 'history'
            WHEN point > meetings - test_games THEN 'test' ELSE 'train' END AS segment,
       total_goals, trend, prediction,
       if(segment IN ('test', 'next'), prediction - 1.96 * sigma, NULL) AS band_low,
       if(segment IN ('test', 'next'), prediction + 1.96 * sigma, NULL) AS band_high
FROM points LEFT JOIN trend_holdout_errors USING (team_a, team_b)
