-- uses: sides
SELECT coach, team, count(*) AS games, avg(scored) AS avg_scored FROM sides WHERE coach IS NOT NULL GROUP BY ALL
