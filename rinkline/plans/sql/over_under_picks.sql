-- uses: trend_holdout_errors, safe_bets
SELECT e.team_a, e.team_b, e.forecast, e.sigma, e.mean_total, direction AS pick, line, probability
FROM trend_holdout_errors e LEFT JOIN safe_bets b ON b.team_a = e.team_a AND b.team_b = e.team_b AND n = meetings
