-- uses: played, coach_profile, coach_team_profile
SELECT game_id,
       coalesce(h.avg_scored, 0) AS home_coach_avg_scored, coalesce(a.avg_scored, 0) AS away_coach_avg_scored,
       coalesce(h.avg_conceded, 0) AS home_coach_avg_conceded, coalesce(a.avg_conceded, 0) AS away_coach_avg_conceded,
       coalesce(h.win_rate, 0) AS home_coach_win_rate, coalesce(a.win_rate, 0) AS away_coach_win_rate,
       coalesce(h.avg_sog, 0) AS home_coach_avg_sog, coalesce(a.avg_sog, 0) AS away_coach_avg_sog,
       coalesce(h.avg_pim, 0) AS home_coach_avg_pim, coalesce(a.avg_pim, 0) AS away_coach_avg_pim,
       coalesce(t.avg_scored, 0) AS home_coach_team_avg_scored,
       home_coach_avg_scored - away_coach_avg_scored AS coach_scored_diff,
       home_coach_avg_conceded - away_coach_avg_conceded AS coach_conceded_diff,
       home_coach_win_rate - away_coach_win_rate AS coach_win_rate_diff,
       home_coach_avg_sog - away_coach_avg_sog AS coach_sog_diff,
       home_coach_avg_pim - away_coach_avg_pim AS coach_pim_diff,
       coalesce(home_coach_avg_scored * home_sog, 0) AS coach_offense_power,
       coalesce(away_coach_avg_conceded * if(isnan(away_goalies_savepctg), NULL, away_goalies_savepctg),
           0) AS coach_defense_strength
FROM played
LEFT JOIN coach_profile h ON h.coach = home_coach
LEFT JOIN coach_profile a ON a.coach = away_coach
LEFT JOIN coach_team_profile t ON t.coach = home_coach AND t.team = home_team
