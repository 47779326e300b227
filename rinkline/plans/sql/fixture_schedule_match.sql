-- uses: well_formed, schedule_entries
SELECT r.*, doc_id IS NOT NULL AS matched, game_id, game_type, start_utc
FROM well_formed r LEFT JOIN schedule_entries e
    ON is_newest AND schedule_date = match_date AND e.home_team = r.home_team AND e.away_team = r.away_team
    AND abs(start_utc::DATE - schedule_date) <= 1
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY doc_id, position) = 1
