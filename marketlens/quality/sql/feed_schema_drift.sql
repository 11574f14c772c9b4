WITH objects AS (
    SELECT extracted_at, unnest(elements) AS object
    FROM (SELECT *, try_cast(payload AS JSON)->'$[*]' AS elements FROM market_payloads WHERE http_status = 200)
    WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN elements])
)
SELECT json_key, count(*) AS present,
       count(*) FILTER (json_type(object, json_key) = 'NULL') AS null_values,
       (SELECT count(*) FROM objects) - count(*) AS absent,
       min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS json_key FROM objects)
GROUP BY json_key
