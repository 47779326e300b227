SELECT request_id, upper(trim(home_input, ' ')) AS home_team, upper(trim(away_input, ' ')) AS away_team,
       CASE WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d') THEN try_strptime(typed, '%Y-%m-%d')
            WHEN regexp_full_match(typed, '\d\d\.\d\d\.\d\d') THEN try_strptime(typed,
                '%d.%m.%y') END::DATE AS match_date
FROM (SELECT *, trim(date_input, ' ') AS typed FROM forecast_requests)
