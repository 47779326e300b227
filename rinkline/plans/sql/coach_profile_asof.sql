-- uses: sides
SELECT s.game_id, s.side, s.coach, count(e.game_id) AS prior_games,
       coalesce(avg(e.scored), 0) AS avg_scored, coalesce(avg(e.conceded), 0) AS avg_conceded,
       coalesce(avg((e.scored > e.conceded)::INT), 0) AS win_rate,
       coalesce(sum(e.sog) / count(*), 0) AS avg_sog, coalesce(sum(e.pim) / count(*), 0) AS avg_pim
FROM sides s LEFT JOIN sides e ON e.coach = s.coach AND e.game_date < s.game_date GROUP BY 1, 2, 3
