-- uses: schedule_entries, known
SELECT league, schedule_date, position, game_id, game_type, coalesce(home_team, 'N/A') AS home_team,
       coalesce(away_team, 'N/A') AS away_team, coalesce(strftime(start_utc, '%H:%M'), 'N/A') AS start_time,
       if(regexp_full_match(season, '\d{8}'), season[:4] || '-' || (season[:4]::INT + 1),
           coalesce(season, 'N/A')) AS season,
       (SELECT count(*) FROM known g WHERE g.home_team <> g.away_team
            AND list_sort([g.home_team, g.away_team]) = list_sort([e.home_team, e.away_team])) AS match_count
FROM schedule_entries e WHERE is_newest
