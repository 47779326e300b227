-- uses: requests
SELECT * FROM requests
WHERE match_date IS NOT NULL AND home_team IN (SELECT team FROM teams) AND away_team IN (SELECT team FROM teams)
