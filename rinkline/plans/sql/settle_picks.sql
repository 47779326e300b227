-- uses: trends
WITH bets AS (
    SELECT halves / 2 AS line, direction, if(direction = 'over', 1, -1) AS way
    FROM range(7, 18) AS lines(halves), (VALUES ('over'), ('under')) AS directions(direction)
), counts AS (
    SELECT line, direction, count(*) FILTER (sign(total_goals - line) = way) AS success_count,
           count(*) FILTER (sign(total_goals - line) = -way) AS failure_count,
           count(*) FILTER (total_goals = line) AS return_count, count(*) AS calls
    FROM bets LEFT JOIN trends ON sign(prediction - line) = way GROUP BY line, direction
)
SELECT * EXCLUDE (calls), success_count / calls AS success_rate, failure_count / calls AS failure_rate,
       return_count / calls AS return_rate
FROM counts
