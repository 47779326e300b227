-- uses: played
WITH unblocked AS (
    SELECT *, if(home_sog IS NULL, NULL, total_shots_home) AS home_ff,
           if(away_sog IS NULL, NULL, total_shots_away) AS away_ff
    FROM played
)
SELECT game_id, home_ff + home_blockedshots AS home_cf, away_ff + away_blockedshots AS away_cf,
       away_cf AS home_ca, home_cf AS away_ca, home_ff, away_ff, away_ff AS home_fa, home_ff AS away_fa,
       100 * home_cf / (home_cf + home_ca + 1e-6) AS home_cf_pct, 100 - home_cf_pct AS away_cf_pct,
       100 * home_ff / (home_ff + home_fa + 1e-6) AS home_ff_pct, 100 - home_ff_pct AS away_ff_pct
FROM unblocked
