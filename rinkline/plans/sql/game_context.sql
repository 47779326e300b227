-- uses: game_bodies, roster_players
WITH fields AS (
    SELECT game_id, l.j -> '$.gameDate' AS game_date, l.j -> '$.homeTeam.abbrev' AS home_team,
           l.j -> '$.awayTeam.abbrev' AS away_team, l.j -> '$.venue.default' AS venue,
           to_json(strftime(try_strptime(l.j ->> '$.startTimeUTC', '%Y-%m-%dT%H:%M:%SZ')
               AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%H:%M')) AS game_time,
           r.j -> '$.gameInfo.homeTeam.headCoach.default' AS home_coach,
           r.j -> '$.gameInfo.awayTeam.headCoach.default' AS away_coach,
           r.j -> '$.gameInfo.referees[0].default' AS referee_1, r.j -> '$.gameInfo.referees[1].default' AS referee_2,
           r.j -> '$.gameInfo.linesmen[0].default' AS linesman_1, r.j -> '$.gameInfo.linesmen[1].default' AS linesman_2
    FROM game_bodies l JOIN game_bodies r USING (game_id) JOIN game_bodies p USING (game_id)
    WHERE l.doc_kind = 'landing' AND r.doc_kind = 'right_rail' AND p.doc_kind = 'play_by_play'
), texts AS (
    SELECT game_id, if(json_type(COLUMNS(* EXCLUDE (game_id))) = 'VARCHAR', COLUMNS(* EXCLUDE (game_id)) ->> '$', 'N/A')
    FROM fields
)
SELECT texts.*, (count(*) FILTER (side = 'home' AND status = 'scratched'))::INT AS home_scratch_count,
       (count(*) FILTER (side = 'away' AND status = 'scratched'))::INT AS away_scratch_count,
       (count(*) FILTER (side = 'home'))::INT AS home_total_players,
       (count(*) FILTER (side = 'away'))::INT AS away_total_players
FROM texts LEFT JOIN roster_players USING (game_id) GROUP BY ALL
