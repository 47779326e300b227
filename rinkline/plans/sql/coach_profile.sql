-- uses: sides
SELECT coach, count(*) AS games, avg(scored) AS avg_scored, avg(conceded) AS avg_conceded,
       avg((scored > conceded)::INT) AS win_rate,
       coalesce(sum(sog), 0) / count(*) AS avg_sog, coalesce(sum(pim), 0) / count(*) AS avg_pim
FROM sides WHERE coach IS NOT NULL GROUP BY coach
