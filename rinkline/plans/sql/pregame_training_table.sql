-- uses: played, season_stage, travel_fatigue, recent_winrate, roster_readiness, game_climate_feature
-- uses: coach_profile_asof, standings_asof, trends
WITH priors AS (
    SELECT g.game_id, count(e.game_id) AS prior_meetings, arg_max(e.trend, e.meeting_no) AS prior_trend
    FROM played g LEFT JOIN trends e ON e.team_a = g.team_a AND e.team_b = g.team_b AND e.game_date < g.game_date
    GROUP BY ALL
)
SELECT g.game_id, g.game_date, g.season, tournament_stage, home_travel_distance, away_travel_distance,
       home_travel_fatigue, away_travel_fatigue, home_days_since_last_trip, away_days_since_last_trip,
       home_winrate, away_winrate, hc.win_rate AS home_coach_win_rate, ac.win_rate AS away_coach_win_rate,
       h.points AS home_points, a.points AS away_points,
       h.league_position AS home_league_position, a.league_position AS away_league_position,
       home_scratch_count, away_scratch_count, home_arena_avg_temp, prior_meetings, prior_trend, total_goals
FROM played g JOIN season_stage USING (game_id) JOIN travel_fatigue USING (game_id) JOIN recent_winrate USING (game_id)
JOIN roster_readiness USING (game_id) JOIN game_climate_feature USING (game_id) JOIN priors USING (game_id)
JOIN coach_profile_asof hc ON hc.game_id = g.game_id AND hc.side = 'home'
JOIN coach_profile_asof ac ON ac.game_id = g.game_id AND ac.side = 'away'
JOIN standings_asof h ON h.team = g.home_team AND h.game_date = g.game_date
JOIN standings_asof a ON a.team = g.away_team AND a.game_date = g.game_date
