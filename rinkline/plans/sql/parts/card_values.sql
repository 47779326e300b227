-- Each side's value of every card metric in every played game.
-- uses: played
WITH numbers AS (
    SELECT game_id, COLUMNS('_(score|sog|hits|pim|plusminus|saves|shifts|against|blockedshots)$|pctg$|^total_shots')::DOUBLE
    FROM played
), zeroed AS (
    SELECT game_id, if(NOT isnan(COLUMNS(* EXCLUDE (game_id))), COLUMNS(* EXCLUDE (game_id)), 0) FROM numbers
), filled AS (
    SELECT zeroed.*, game_date, meeting_no, meetings, home_team, away_team, period_number,
           if(NOT isnan(game_duration), game_duration, 60) AS minutes
    FROM zeroed JOIN played USING (game_id)
), shares AS (
    SELECT *, 50 * total_shots_home / (total_shots_home + total_shots_away + 1e-6)
              + 50 * (total_shots_home + home_blockedshots)
                / (total_shots_home + home_blockedshots + total_shots_away + away_blockedshots + 1e-6) AS home_control
    FROM filled
)
SELECT game_id, game_date, meeting_no, meetings, is_host,
       if(is_host, home_team, away_team) AS team, if(is_host, away_team, home_team) AS opponent,
       if(if(is_host, home_score > away_score, away_score > home_score), 100, 0) AS win_pct,
       if(is_host, home_score, away_score) AS goals, if(is_host, home_sog, away_sog) AS sog,
       if(is_host, home_hits, away_hits) AS hits, if(is_host, home_pim, away_pim) AS pim,
       if(is_host, home_total_plusminus, away_total_plusminus) AS plusminus,
       100 * if(is_host, home_powerplaypctg, away_powerplaypctg) AS powerplay_pct,
       100 * if(is_host, home_faceoffwinningpctg, away_faceoffwinningpctg) AS faceoff_pct,
       sog / (if(is_host, away_goalies_saves, home_goalies_saves) + 1e-6) AS shooting_efficiency,
       if(is_host, home_control, 100 - home_control) AS puck_control,
       if(is_host, home_forwards_shifts + home_defense_shifts, away_forwards_shifts + away_defense_shifts)
           / nullif(minutes, 0) AS shifts_per_min,
       100 * if(is_host, home_goalies_saves, away_goalies_saves)
           / nullif(if(is_host, home_goalies_total_shots_against, away_goalies_total_shots_against), 0) AS save_pct,
       100 * if(is_host, home_defense_blockedshots, away_defense_blockedshots) / nullif(sog, 0) AS defense_pct,
       if(period_number > 3, 1, 0) AS overtime
FROM shares, (VALUES (true), (false)) AS hosting(is_host)
