-- For each side of a game, its team's last ten games from earlier dates; `back` is 1 for the latest.
-- uses: sides
WITH mornings AS (SELECT *, min(game_no) OVER (PARTITION BY team, game_date) AS first_of_day FROM sides)
SELECT s.game_id, s.side, back, e.total_goals, e.scored > e.conceded AS won
FROM (SELECT *, unnest(range(1, 11)) AS back FROM mornings) s
LEFT JOIN sides e ON e.team = s.team AND e.game_no = s.first_of_day - back
