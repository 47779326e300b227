SELECT team, obs_date, avg(tavg) AS temp FROM weather
WHERE NOT isnan(tavg) AND year(obs_date) BETWEEN 2006 AND 2026 GROUP BY team, obs_date
