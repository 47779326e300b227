-- uses: sides
WITH results AS (SELECT *, 1000 * (scored > conceded)::INT AS per_mille FROM sides)
SELECT team, opponent, count(*) AS meetings, year(min(game_date))::INT AS first_year,
       (count(*) FILTER (scored > conceded AND meeting_no > results.meetings - 10))::INT AS wins_last_10,
       round_even(avg(per_mille), 0) / 10 AS win_pct,
       coalesce(round_even(avg(per_mille) FILTER (side = 'home'), 0) / 10, 0) AS win_pct_home,
       coalesce(round_even(avg(per_mille) FILTER (side = 'away'), 0) / 10, 0) AS win_pct_away
FROM results GROUP BY team, opponent
