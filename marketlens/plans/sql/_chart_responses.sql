-- Each sound chart response with its three series.
SELECT *
FROM (
    SELECT response_id, coin_id, extracted_at, try_cast(payload AS JSON) AS body,
           [body->'$.prices[*]', body->'$.market_caps[*]', body->'$.total_volumes[*]'] AS series
    FROM chart_payloads
    WHERE http_status = 200
)
WHERE json_type(body, ['prices', 'market_caps', 'total_volumes']) = ['ARRAY', 'ARRAY', 'ARRAY']
  AND [point FOR point IN flatten(series) IF NOT regexp_full_match(point::VARCHAR, '\[[0-9]+,(null|[-+.e0-9]+)\]')] = []
