-- uses: played, sides, pair_travel, head_to_head_history, home_advantage_features, roster_readiness
-- uses: season_stage, shot_attempt_shares, pair_goal_trend, game_climate_feature
WITH earlier AS (
    SELECT s.game_id, s.side, e.total_goals, e.points,
           row_number() OVER (PARTITION BY s.game_id, s.side ORDER BY e.meeting_no DESC) AS back
    FROM sides s JOIN sides e ON e.team = s.team AND e.opponent = s.opponent AND e.game_date < s.game_date
), form AS (
    SELECT game_id, side, max(total_goals) - min(total_goals) AS spread,
           if(count(*) >= 5, count(*) FILTER (back <= 5 AND points = 2) / 5, NULL) AS rate
    FROM earlier WHERE back <= 10 GROUP BY ALL
), counted AS (
    SELECT * FROM sides QUALIFY row_number()
           OVER (PARTITION BY team, opponent, game_date ORDER BY side DESC, game_id) = 1
), season_points AS (
    SELECT team, opponent, game_date,
           sum(points) OVER (PARTITION BY team, opponent, season ORDER BY game_date) AS cum_points
    FROM counted
), per_side AS (
    SELECT game_id, side, league, cum_points, km, fatigue, coalesce(rate, 0) AS winrate,
           coalesce(spread, max(total_goals) OVER pair - min(total_goals) OVER pair) AS goals_range,
           if(coach IS NULL, 0, avg((points = 2)::INT) OVER (PARTITION BY team_a, team_b, coach)) AS coach_rate,
           if(coach IS NULL, 0, avg(scored) OVER (PARTITION BY team, opponent, coach)) AS coach_team_scored
    FROM sides JOIN pair_travel USING (game_id, side) LEFT JOIN form USING (game_id, side)
    JOIN season_points USING (team, opponent, game_date) JOIN teams USING (team)
    WINDOW pair AS (PARTITION BY team_a, team_b)
)
SELECT g.game_id, g.team_a, g.team_b, g.game_date, g.home_team, winner, tournament_stage,
       coalesce(nullif(referee_1, 'nan'), 'Unknown') AS referee_1, g.total_goals, lagged_total_goals,
       lagged_goal_difference, h.goals_range + a.goals_range AS combined_goals_range,
       if(h.league = a.league AND h.cum_points < a.cum_points, 2, 1) AS home_league_position,
       if(h.league = a.league AND a.cum_points < h.cum_points, 2, 1) AS away_league_position,
       home_scratch_count, away_scratch_count, home_advantage_score,
       h.km AS home_travel_distance, a.km AS away_travel_distance,
       h.fatigue AS home_travel_fatigue, a.fatigue AS away_travel_fatigue,
       h.coach_rate - a.coach_rate AS coach_win_rate_diff, h.coach_team_scored AS home_coach_team_avg_scored,
       coalesce(readiness_diff, 0) AS readiness_diff, coalesce(home_cf_pct, 0) AS home_cf_pct,
       coalesce(home_ff_pct, 0) AS home_ff_pct, h.winrate AS home_winrate, a.winrate AS away_winrate, total_goals_trend,
       if(filled, coalesce(avg(if(filled, NULL, c.home_arena_avg_temp)) OVER (PARTITION BY g.team_a, g.team_b), 0),
          c.home_arena_avg_temp) AS home_arena_avg_temp
FROM played g JOIN head_to_head_history USING (game_id) JOIN home_advantage_features USING (game_id)
JOIN roster_readiness USING (game_id) JOIN season_stage USING (game_id) JOIN shot_attempt_shares USING (game_id)
JOIN pair_goal_trend USING (game_id) JOIN game_climate_feature c USING (game_id)
JOIN per_side h ON h.game_id = g.game_id AND h.side = 'home'
JOIN per_side a ON a.game_id = g.game_id AND a.side = 'away'
