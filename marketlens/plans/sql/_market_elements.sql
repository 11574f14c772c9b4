-- Each element of each markets response that is an array, typed, and whether it is sound.
WITH elements AS (
    SELECT response_id, extracted_at, unnest(try_cast(payload AS JSON)->'$[*]') AS e
    FROM market_payloads
    WHERE http_status = 200
),
typed AS (
    SELECT response_id, e,
           e->>'id' AS id, e->>'symbol' AS symbol, e->>'name' AS name,
           try_cast(e->>'current_price' AS DECIMAL(22, 12)) AS current_price,
           try_cast(e->>'market_cap' AS DECIMAL(22, 4)) AS market_cap,
           try_cast(e->>'market_cap_rank' AS INTEGER) AS market_cap_rank,
           try_cast(e->>'total_volume' AS DECIMAL(22, 4)) AS total_volume,
           try_cast(e->>'high_24h' AS DECIMAL(22, 12)) AS high_24h,
           try_cast(e->>'low_24h' AS DECIMAL(22, 12)) AS low_24h,
           try_cast(e->>'price_change_24h' AS DECIMAL(22, 12)) AS price_change_24h,
           try_cast(e->>'price_change_percentage_24h' AS DECIMAL(22, 12)) AS price_change_percentage_24h,
           try_cast(e->>'circulating_supply' AS DECIMAL(38, 8)) AS circulating_supply,
           try_cast(e->>'total_supply' AS DECIMAL(38, 8)) AS total_supply,
           try_cast(e->>'ath' AS DECIMAL(22, 12)) AS ath,
           try_cast(e->>'ath_date' AS TIMESTAMP) AS ath_date,
           try_cast(e->>'last_updated' AS TIMESTAMP) AS last_updated,
           extracted_at
    FROM elements
)
SELECT * EXCLUDE (e, read) RENAME (price_change_percentage_24h AS price_change_pct_24h),
       list_bool_and([
           coalesce(json_type(e, key) = 'NULL', false) OR json_type(read, key) <> 'NULL'
           FOR key IN json_keys(read)[3:18]
       ]) AS sound
FROM (SELECT *, to_json(typed) AS read FROM typed)
