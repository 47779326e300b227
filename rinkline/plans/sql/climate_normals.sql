-- uses: daily_weather
WITH days AS (
    SELECT team, month(obs_date)::INT AS month, day(obs_date)::INT AS day, count(*)::INT AS years, avg(temp) AS avg_temp
    FROM daily_weather GROUP BY ALL
), spans AS (
    SELECT *, try_cast('2006-' || month || '-' || day AS DATE) AS since,
           try_cast('2026-' || month || '-' || day AS DATE) AS until
    FROM days
)
SELECT s.team, month, day, years, any_value(avg_temp) AS avg_temp, avg(temp) AS span_temp
FROM spans s LEFT JOIN daily_weather w ON w.team = s.team AND obs_date BETWEEN since AND until GROUP BY ALL
