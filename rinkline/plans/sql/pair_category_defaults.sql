-- uses: played
WITH cells AS (
    SELECT * FROM (
        SELECT team_a, team_b, meeting_no > meetings - 10 AS is_recent, venue, game_time, home_coach, away_coach,
               coalesce(nullif(COLUMNS('^(referee|linesman)_[12]$'), 'nan'), 'Unknown')
        FROM played
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (team_a, team_b, is_recent))))
), counts AS (
    SELECT team_a, team_b, feature, value, count(value) AS overall, count(value) FILTER (is_recent) AS recent
    FROM cells GROUP BY ALL
)
SELECT team_a, team_b, feature, count(value) AS distinct_values,
       coalesce(first(value ORDER BY overall DESC, value) FILTER (overall > 0), 'Unknown') AS usual_value,
       coalesce(first(value ORDER BY recent DESC, value) FILTER (recent > 0), 'Unknown') AS recent_value
FROM counts GROUP BY ALL
