WITH refused AS (
    SELECT 'markets' AS feed, * FROM market_payloads
    WHERE http_status IS DISTINCT FROM 200
       OR json_type(try_cast(payload AS JSON)) IS DISTINCT FROM 'ARRAY'
       OR response_id IN (SELECT response_id FROM $_market_elements WHERE NOT sound)
    UNION ALL BY NAME
    SELECT 'global' AS feed, * FROM global_payloads ANTI JOIN $_global_responses USING (response_id)
    UNION ALL BY NAME
    SELECT 'chart' AS feed, * FROM chart_payloads ANTI JOIN $_chart_responses USING (response_id)
)
SELECT feed, response_id, extracted_at, http_status,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_valid(payload) THEN 'bad_content'
            ELSE 'malformed_json' END AS reason
FROM refused
