SELECT game_id, doc_kind, first(j ORDER BY fetched_at DESC, doc_id DESC) AS j, min(fetched_at) AS first_fetched
FROM (SELECT *, try_cast(body AS JSON) AS j FROM game_docs) WHERE json_type(j) = 'OBJECT' GROUP BY game_id, doc_kind
