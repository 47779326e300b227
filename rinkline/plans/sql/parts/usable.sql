-- Trainable games, numbered within their pair; the first m of n train.
-- uses: played
SELECT *, row_number() OVER (PARTITION BY team_a, team_b ORDER BY meeting_no) AS place,
       count(*) OVER (PARTITION BY team_a, team_b) AS n,
       if(n <= 5, n - 1, floor(n * CASE WHEN n < 30 THEN 0.9 WHEN n < 100 THEN 0.85 ELSE 0.8 END))::BIGINT AS m
FROM played
WHERE venue IS NOT NULL AND home_coach IS NOT NULL AND away_coach IS NOT NULL AND game_time IS NOT NULL
