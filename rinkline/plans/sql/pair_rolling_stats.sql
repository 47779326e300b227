-- uses: played
WITH earlier AS (
    SELECT g.game_id, e.total_goals::DOUBLE AS x, x - avg(x) OVER (PARTITION BY g.game_id) AS d
    FROM played g JOIN played e ON e.team_a = g.team_a AND e.team_b = g.team_b
        AND e.meeting_no BETWEEN g.meeting_no - 5 AND g.meeting_no - 1
    WHERE g.meeting_no > 5
), described AS (
    SELECT game_id, min(x) AS ts_min, max(x) AS ts_max, avg(x) AS ts_mean, median(x) AS ts_median,
           var_pop(x) AS ts_variance, stddev_pop(x) AS ts_std, sum(x * x) AS ts_energy, sqrt(avg(x * x)) AS ts_rms,
           max(x) - min(x) AS ts_range, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS ts_iqr,
           avg(abs(d)) AS ts_mean_abs_dev, mad(x) AS ts_median_abs_dev,
           avg(pow(d, 3)) / pow(nullif(var_pop(x), 0), 1.5) AS ts_skewness,
           avg(pow(d, 4)) / pow(nullif(var_pop(x), 0), 2) - 3 AS ts_kurtosis, entropy(x) / log2(5) AS ts_entropy
    FROM earlier GROUP BY game_id
)
SELECT game_id, coalesce(COLUMNS('^ts_'), 0) FROM played LEFT JOIN described USING (game_id) WHERE meetings >= 5
