-- uses: sides
WITH means AS (
    SELECT team, opponent,
           coalesce(list_avg((list(total_goals ORDER BY game_no DESC) FILTER (side = 'home'))[:10]), 0) AS hosted,
           coalesce(list_avg((list(total_goals ORDER BY game_no DESC) FILTER (side = 'away'))[:10]), 0) AS visited,
           count(*) AS games
    FROM sides GROUP BY GROUPING SETS ((team, opponent), (team))
), figures AS (
    SELECT *, if(hosted = 0, visited, if(visited = 0, hosted, 0.6 * hosted + 0.4 * visited)) AS as_host,
           if(hosted = 0, visited, if(visited = 0, hosted, 0.6 * visited + 0.4 * hosted)) AS as_guest
    FROM means
)
SELECT h.team AS home_team, h.opponent AS away_team, h.games AS meetings, (h.as_host + a.as_guest) / 2 AS blend,
       (all_h.as_host + all_a.as_guest) / 2 AS all_games_blend, round_even(round(blend, 9), 0)::INT AS forecast
FROM figures h JOIN figures a ON a.team = h.opponent AND a.opponent = h.team
JOIN figures all_h ON all_h.team = h.team AND all_h.opponent IS NULL
JOIN figures all_a ON all_a.team = a.team AND all_a.opponent IS NULL
