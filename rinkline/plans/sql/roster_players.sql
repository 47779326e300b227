-- uses: game_bodies
WITH lists(game_id, status, side, people) AS (
    SELECT game_id, 'dressed', NULL, json_extract(j, '$.rosterSpots[*]') FROM game_bodies
    WHERE doc_kind = 'play_by_play'
    UNION ALL SELECT game_id, 'scratched', 'home', json_extract(j, '$.gameInfo.homeTeam.scratches[*]')
    FROM game_bodies WHERE doc_kind = 'right_rail'
    UNION ALL SELECT game_id, 'scratched', 'away', json_extract(j, '$.gameInfo.awayTeam.scratches[*]')
    FROM game_bodies WHERE doc_kind = 'right_rail'
), persons AS (SELECT *, unnest(people) AS person, generate_subscripts(people, 1)::INT AS position FROM lists),
named AS (
    SELECT p.game_id, status,
           coalesce(side, if(json_type(person, '$.teamId') LIKE '%INT',
               CASE (person -> '$.teamId') WHEN (j -> '$.homeTeam.id') THEN 'home' WHEN (j -> '$.awayTeam.id') THEN 'away' END,
               NULL)) AS side,
           position,
           trim(array_to_string(list_transform(['$.firstName', '$.firstName.default', '$.lastName',
               '$.lastName.default'],
               lambda path: if(json_type(person, path) = 'VARCHAR', person ->> path, NULL)), ' '), ' ') AS player_name
    FROM persons p LEFT JOIN game_bodies l ON l.game_id = p.game_id AND doc_kind = 'landing'
)
SELECT * FROM named WHERE side IS NOT NULL AND player_name <> ''
