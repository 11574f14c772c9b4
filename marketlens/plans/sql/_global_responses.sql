-- Each sound whole-market response, typed.
WITH sent AS (
    SELECT response_id, extracted_at, try_cast(payload AS JSON) AS body, [
        '$.data.active_cryptocurrencies', '$.data.total_market_cap.usd', '$.data.total_volume.usd',
        '$.data.market_cap_percentage.btc', '$.data.market_cap_percentage.eth',
        '$.data.market_cap_change_percentage_24h_usd'
    ] AS paths, [json_extract_string(body, path) FOR path IN paths] AS texts
    FROM global_payloads
    WHERE http_status = 200
)
SELECT response_id,
       texts[1]::INTEGER AS active_cryptocurrencies,
       texts[2]::DECIMAL(22, 4) AS total_market_cap_usd,
       texts[3]::DECIMAL(22, 4) AS total_volume_usd,
       texts[4]::DECIMAL(22, 12) AS btc_dominance,
       texts[5]::DECIMAL(22, 12) AS eth_dominance,
       texts[6]::DECIMAL(22, 12) AS market_cap_change_pct_24h,
       extracted_at
FROM sent
WHERE len([path FOR path IN paths IF json_type(body, path) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')]) = 6
