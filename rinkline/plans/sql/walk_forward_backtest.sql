-- uses: trends, safe_bets
WITH bets AS (
    SELECT season, direction AS pick, probability, sign(total_goals - line) * if(direction = 'over', 1, -1) AS result
    FROM trends t JOIN safe_bets b ON b.team_a = t.team_a AND b.team_b = t.team_b AND b.n = t.meeting_no - 1
)
SELECT season, pick, count(*) AS picks, count(*) FILTER (result = 1) AS success_count,
       count(*) FILTER (result = -1) AS failure_count, count(*) FILTER (result = 0) AS return_count,
       success_count / picks AS success_rate, avg(probability) AS mean_probability
FROM bets GROUP BY season, pick
