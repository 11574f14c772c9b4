WITH RECURSIVE held AS (
    SELECT DISTINCT id, nullif(lower(trim(symbol, ' ')), '') AS symbol, nullif(lower(trim(name, ' ')), '') AS name
    FROM raw_coins_markets
    WHERE id IS NOT NULL
),
links AS (SELECT one.id AS source, other.id AS target FROM held AS one JOIN held AS other USING (symbol, name)),
reached (coin_id, member) AS (
    SELECT id, id FROM held UNION SELECT coin_id, target FROM reached JOIN links ON source = member
)
SELECT coin_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY coin_id
