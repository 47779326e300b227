-- uses: outlooks
SELECT team_a, team_b, test_games, mae, rmse, sigma, forecast, forecast - 1.96 * sigma AS band_low,
       forecast + 1.96 * sigma AS band_high, mean_total
FROM outlooks WHERE n = meetings
