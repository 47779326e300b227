-- Every line of every outlook. The normal distribution is its Taylor series.
-- uses: outlooks
WITH lines AS (
    SELECT *, unnest(range(2 * round_even(mean_total - 1, 0)::INT,
               2 * round_even(mean_total + 1.5, 0)::INT)) / 2 AS line
    FROM outlooks WHERE sigma <> 0
), distances_to_line AS (SELECT *, least(abs(forecast - line) / sigma, 8) AS z FROM lines)
SELECT *, if(forecast > line, 'over', 'under') AS direction,
       0.5 + exp(-z * z / 2) / sqrt(2 * pi()) * z
           * list_reduce(range(241, 1, -2)::DOUBLE[], lambda rest, k: 1 + rest * z * z / k, 1::DOUBLE) AS probability
FROM distances_to_line
