-- uses: played, stream_scratch_counts
WITH squads AS (
    SELECT g.game_id, coalesce(home_scratch_count, 0) AS home_out, coalesce(away_scratch_count, 0) AS away_out,
           home_forwards_count + home_defense_count + home_goalies_count AS home_in,
           away_forwards_count + away_defense_count + away_goalies_count AS away_in
    FROM played g LEFT JOIN stream_scratch_counts s ON s.game_id = trim(g.game_id, ' ')
)
SELECT game_id, home_out AS home_scratch_count, away_out AS away_scratch_count,
       home_in + home_out AS home_total_players, away_in + away_out AS away_total_players,
       if(home_in < 0, 0, home_in / greatest(home_total_players, 1)) AS home_readiness,
       if(away_in < 0, 0, away_in / greatest(away_total_players, 1)) AS away_readiness,
       home_readiness - away_readiness AS readiness_diff
FROM squads
