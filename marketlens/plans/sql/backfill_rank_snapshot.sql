WITH opening AS (
    SELECT * FROM $_observations
    QUALIFY (market_cap_rank, current_price, market_cap) IS DISTINCT FROM
            lag((market_cap_rank, current_price, market_cap)) OVER (PARTITION BY id ORDER BY extracted_at)
)
SELECT id AS coin_id, symbol AS coin_symbol, name AS coin_name, current_price AS price_usd,
       market_cap AS market_cap_usd, market_cap_rank, extracted_at, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS valid_to
FROM opening
