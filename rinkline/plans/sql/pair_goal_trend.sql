-- uses: trends
SELECT game_id, team_a, team_b, total_goals, trend AS total_goals_trend, meeting_no = meetings AS is_latest FROM trends
