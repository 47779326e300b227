-- uses: well_formed, market_lines
SELECT r.*, coalesce(quotes, 0) AS quotes, total_line
FROM well_formed r LEFT JOIN market_lines
    ON odds_date = match_date AND team_a = least(home_team, away_team) AND team_b = greatest(home_team, away_team)
