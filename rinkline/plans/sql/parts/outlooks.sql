-- After every meeting from a pair's tenth on: the test errors, forecast and mean total as they stood then.
-- uses: trends
WITH seen AS (
    SELECT t.team_a, t.team_b, t.meeting_no AS n, t.meetings, t.forecast, e.total_goals,
           if(e.meeting_no > floor(n * CASE WHEN n < 30 THEN 0.9 WHEN n < 100 THEN 0.85 ELSE 0.8 END),
              e.total_goals - e.prediction, NULL) AS miss
    FROM trends t JOIN trends e ON e.team_a = t.team_a AND e.team_b = t.team_b AND e.meeting_no <= t.meeting_no
    WHERE t.meeting_no >= 10
)
SELECT team_a, team_b, n, meetings, forecast, count(miss) AS test_games, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, stddev_pop(miss) AS sigma,
       round_even(100 * sum(total_goals) / n, 0) / 100 AS mean_total
FROM seen GROUP BY team_a, team_b, n, meetings, forecast
