-- uses: mapped
SELECT * FROM mapped WHERE home_team IN (SELECT team FROM teams) AND away_team IN (SELECT team FROM teams)
