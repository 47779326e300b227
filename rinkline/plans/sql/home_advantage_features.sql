-- uses: played
WITH filled AS (
    SELECT game_id, home_goalies_total_shots_against AS home_faced, away_goalies_total_shots_against AS away_faced,
           coalesce(if(isnan(COLUMNS('pctg$')), NULL, COLUMNS('pctg$')), 0),
           coalesce(COLUMNS('_(sog|blockedshots|pim|saves)$'), 0)
    FROM played
)
SELECT game_id, home_goalies_savepctg - away_goalies_savepctg AS savepctg_diff,
       home_faceoffwinningpctg - away_faceoffwinningpctg AS faceoff_diff, home_sog - away_sog AS sog_diff,
       home_blockedshots - away_blockedshots AS blockedshots_diff, home_pim - away_pim AS pim_diff,
       home_pim + away_pim AS pim_total,
       savepctg_diff + faceoff_diff + sog_diff / 10 + blockedshots_diff / 10 AS home_advantage_score,
       (savepctg_diff > 0 AND faceoff_diff > 0)::INT AS is_home_favored,
       savepctg_diff * faceoff_diff AS faceoff_save_interaction,
       home_sog / (away_goalies_saves + 1e-6) AS home_shooting_efficiency,
       away_sog / (home_goalies_saves + 1e-6) AS away_shooting_efficiency,
       coalesce(100 * home_goalies_saves / if(home_faced = 0, 1e-6, home_faced), 0) AS home_defense_stability,
       coalesce(100 * away_goalies_saves / if(away_faced = 0, 1e-6, away_faced), 0) AS away_defense_stability
FROM filled
