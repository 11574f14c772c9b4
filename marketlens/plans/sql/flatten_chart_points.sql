WITH sent AS (
    SELECT response_id, coin_id, kind, unnest(series[kind]) AS point, generate_subscripts(series[kind], 1) AS place
    FROM (SELECT *, unnest([1, 2, 3]) AS kind FROM $_chart_responses)
),
aligned AS (
    SELECT response_id, coin_id, epoch_ms((point->>0)::BIGINT) AS point_at,
           min(place) FILTER (kind = 1) AS first_place,
           (last(point->>1 ORDER BY place) FILTER (kind = 1))::DECIMAL(22, 12) AS price_usd,
           (last(point->>1 ORDER BY place) FILTER (kind = 2))::DECIMAL(22, 4) AS market_cap_usd,
           (last(point->>1 ORDER BY place) FILTER (kind = 3))::DECIMAL(22, 4) AS volume_usd
    FROM sent
    GROUP BY ALL
)
SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY first_place))::INTEGER AS position,
       coin_id, point_at, point_at::DATE AS price_date, price_usd, market_cap_usd, volume_usd
FROM aligned
WHERE first_place IS NOT NULL
