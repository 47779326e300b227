SELECT * FROM (SELECT *, try_cast(body AS JSON) AS j FROM odds_docs) WHERE http_status = 200 AND json_type(j) = 'ARRAY'
