WITH firsts AS (
    SELECT trim(game_id, ' ') AS trimmed, * FROM game_period_stats
    WHERE game_id IS NOT NULL AND period_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trimmed, period_number ORDER BY id) = 1
), sums AS (
    SELECT trimmed, count(*) AS periods, coalesce(sum(goals_home), 0)::BIGINT AS home_period_goals,
           coalesce(sum(goals_away), 0)::BIGINT AS away_period_goals
    FROM firsts GROUP BY trimmed
)
SELECT game_id, periods, home_period_goals, away_period_goals,
       CASE WHEN home_score + away_score IS NULL THEN 'no_score' WHEN period_number <> periods THEN 'period_count'
            WHEN home_period_goals = home_score AND away_period_goals = away_score THEN 'ok'
            ELSE 'goals_differ' END AS verdict
FROM games JOIN sums ON trimmed = trim(game_id, ' ')
