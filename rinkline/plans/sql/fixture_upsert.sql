-- uses: schedule_entries
SELECT game_id, league, schedule_date, home_team, away_team, game_type, start_utc,
       min(schedule_date) OVER w AS first_listed, make_timestamp(epoch_us(max(fetched_at) OVER w)) AS last_seen
FROM schedule_entries WHERE game_id IS NOT NULL WINDOW w AS (PARTITION BY game_id)
QUALIFY row_number() OVER (w ORDER BY schedule_date DESC, fetched_at DESC, doc_id DESC, position DESC) = 1
