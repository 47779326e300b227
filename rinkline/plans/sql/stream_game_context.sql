-- uses: game_context, game_bodies
WITH ready AS (
    SELECT game_id, make_timestamp(epoch_us(max(first_fetched))) AS ready_at FROM game_bodies
    WHERE doc_kind IN ('landing', 'right_rail', 'play_by_play') GROUP BY game_id
)
SELECT * EXCLUDE (game_date, linesman_1, linesman_2) FROM ready JOIN game_context USING (game_id)
