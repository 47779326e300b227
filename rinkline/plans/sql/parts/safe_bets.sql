-- uses: offers
SELECT * FROM offers
QUALIFY row_number() OVER (PARTITION BY team_a, team_b, n ORDER BY abs(forecast - line) DESC, direction DESC) = 1
    AND probability > 0.8
