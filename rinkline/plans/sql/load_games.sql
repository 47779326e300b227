-- uses: known
WITH timed AS (SELECT * REPLACE (coalesce(if(isnan(game_duration), NULL, game_duration), 60) AS game_duration)
    FROM known)
SELECT game_id, game_date, season, dayname(game_date) AS day_name, monthname(game_date) AS match_month,
       home_team, away_team,
       if(h.old_code IS NULL, home_abbrev, h.new_code) AS home_abbrev,
       if(a.old_code IS NULL, away_abbrev, a.new_code) AS away_abbrev, total_goals,
       home_forwards_shifts + home_defense_shifts AS home_shifts_sum,
       away_forwards_shifts + away_defense_shifts AS away_shifts_sum,
       home_forwards_giveaways + home_defense_giveaways AS home_giveaways_sum,
       away_forwards_giveaways + away_defense_giveaways AS away_giveaways_sum,
       home_forwards_takeaways + home_defense_takeaways AS home_takeaways_sum,
       away_forwards_takeaways + away_defense_takeaways AS away_takeaways_sum, game_duration,
       (home_hits + away_hits) / nullif(game_duration, 0) AS hits_per_minute,
       (home_sog + away_sog) / nullif(game_duration, 0) AS sog_per_minute,
       (home_pim + away_pim) / nullif(game_duration, 0) AS pim_per_minute,
       (home_shifts_sum + away_shifts_sum) / nullif(game_duration, 0) AS shifts_per_minute
FROM timed
LEFT JOIN team_aliases h ON h.old_code = home_abbrev
LEFT JOIN team_aliases a ON a.old_code = away_abbrev
