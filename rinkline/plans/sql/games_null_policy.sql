-- uses: played
WITH numbers AS (
    SELECT game_id, [UNPACK(COLUMNS(lambda c: NOT regexp_matches(c,
        '^(game_id|game_date|game_time|venue|period_type|neutral_site)$|_(abbrev|name|city|coach|team|1|2)$'))::DOUBLE)] AS xs
    FROM games
)
SELECT game_id, coalesce(nullif(COLUMNS('^(referee|linesman)_[12]$'), 'nan'), 'Unknown'),
       coalesce(home_hits, 0) AS home_hits, coalesce(away_hits, 0) AS away_hits,
       coalesce(if(isnan(COLUMNS('_goalies_savepctg$')), NULL, COLUMNS('_goalies_savepctg$')), 0),
       coalesce(if(isnan(game_duration), NULL, game_duration), 60) AS game_duration,
       len(list_filter(xs, lambda x: x IS NULL OR isnan(x)))::INT AS filled_numbers,
       venue || home_coach || away_coach || game_time IS NOT NULL AS trainable
FROM played JOIN numbers USING (game_id)
