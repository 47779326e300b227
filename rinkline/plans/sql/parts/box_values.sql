-- A row per played game and box-score statistic, with gaps as 0.
-- uses: played
SELECT team_a, team_b, meeting_no, meetings, total_goals, feature, if(isnan(x), 0, x) AS x
FROM (
    SELECT team_a, team_b, meeting_no, meetings, total_goals,
           coalesce(COLUMNS(lambda c: regexp_matches(c, '^(home_|away_|total_shots_|period_number)')
               AND NOT regexp_matches(c, '_(id|abbrev|score|name|city|coach|team|goals|assists)$'))::DOUBLE, 0) AS '\0'
    FROM played
) UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (team_a, team_b, meeting_no, meetings, total_goals))))
