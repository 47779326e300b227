-- uses: trends
SELECT team_a, team_b, meetings, game_date AS last_date, trend, forecast FROM trends WHERE meeting_no = meetings
