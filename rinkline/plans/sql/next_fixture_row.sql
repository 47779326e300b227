-- uses: played, pair_feature_table, roster_readiness, pair_category_defaults, resolve_requests
-- uses: fixture_schedule_match, game_context, first_of_season, daily_weather, distances
WITH history AS (
    SELECT g.team_a, g.team_b, meeting_no, r.home_scratch_count, r.away_scratch_count, home_total_players,
           away_total_players, home_sog, away_sog, lagged_total_goals, combined_goals_range, home_travel_distance,
           away_travel_distance, home_readiness, away_readiness, home_cf_pct
    FROM played g JOIN pair_feature_table USING (game_id) JOIN roster_readiness r USING (game_id)
    WHERE meeting_no > meetings - 10
), series AS (
    SELECT team_a, team_b, feature, list({'x': coalesce(x, 0), 'p': 1::DOUBLE} ORDER BY meeting_no) AS xs
    FROM history UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (team_a, team_b, meeting_no)))) GROUP BY ALL
), levels AS (
    SELECT *, list_reduce(xs, lambda s, y: {'x': s.x + s.p / (s.p + 1) * (y.x - s.x), 'p': s.p / (s.p + 1) + 0.1},
               xs[1]).x AS x
    FROM series
), forecasts AS (
    SELECT team_a, team_b, map_from_entries(list((feature, x))) AS level,
           map_from_entries(list((feature, round_even(round(x, 9), 0)::INT))) AS whole
    FROM levels GROUP BY ALL
), habits AS (
    SELECT team_a, team_b, map_from_entries(list((feature, usual_value))) AS usual
    FROM pair_category_defaults GROUP BY ALL
), temperatures AS (SELECT team_a, team_b, avg(home_arena_avg_temp) AS mean_temp FROM pair_feature_table GROUP BY ALL),
asked AS (
    SELECT *, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b
    FROM resolve_requests WHERE status = 'ok'
)
SELECT r.request_id, r.match_date, c.game_id IS NOT NULL AS scheduled, dayname(r.match_date) AS day_name,
       monthname(r.match_date) AS match_month, coalesce(c.venue, r.venue) AS venue,
       coalesce(c.home_coach, g.home_coach, 'Unknown') AS home_coach,
       coalesce(c.away_coach, g.away_coach, 'Unknown') AS away_coach,
       coalesce(c.referee_1, usual['referee_1']) AS referee_1, coalesce(c.referee_2, usual['referee_2']) AS referee_2,
       coalesce(c.linesman_1, usual['linesman_1']) AS linesman_1,
       coalesce(c.linesman_2, usual['linesman_2']) AS linesman_2,
       coalesce(c.home_scratch_count, whole['home_scratch_count']) AS home_scratch_count,
       coalesce(c.away_scratch_count, whole['away_scratch_count']) AS away_scratch_count,
       coalesce(c.home_total_players, whole['home_total_players']) AS home_total_players,
       coalesce(c.away_total_players, whole['away_total_players']) AS away_total_players,
       whole['home_sog'] AS home_sog, whole['away_sog'] AS away_sog, whole['lagged_total_goals'] AS lagged_total_goals,
       whole['combined_goals_range'] AS combined_goals_range,
       coalesce((SELECT avg(temp) FROM daily_weather WHERE team = r.home_team
                 AND strftime(obs_date, '%m-%d') = strftime(r.match_date, '%m-%d')), mean_temp) AS home_arena_avg_temp,
       if(first_meeting, 0, level['home_travel_distance']) AS home_travel_distance,
       if(first_meeting, km, level['away_travel_distance']) AS away_travel_distance,
       level['home_readiness'] AS home_readiness, level['away_readiness'] AS away_readiness,
       level['home_cf_pct'] AS home_cf_pct
FROM asked r JOIN forecasts USING (team_a, team_b) JOIN habits USING (team_a, team_b)
JOIN temperatures USING (team_a, team_b) JOIN played g USING (team_a, team_b)
JOIN first_of_season USING (request_id) JOIN fixture_schedule_match m USING (request_id)
JOIN distances ON from_team = r.away_team AND to_team = r.home_team
LEFT JOIN game_context c ON c.game_id = m.game_id
WHERE g.meeting_no = g.meetings
