-- uses: card_values
SELECT team, opponent, count(*)::INT AS games,
       coalesce(avg(COLUMNS(* EXCLUDE (game_id, game_date, meeting_no, meetings, is_host, team, opponent, overtime))),
           0),
       10 * sum(overtime)::DOUBLE AS overtime_pct
FROM card_values WHERE meeting_no > meetings - 10 GROUP BY team, opponent
