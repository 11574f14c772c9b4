SELECT id AS coin_id, extracted_at AS changed_at, lag(symbol) OVER coin AS old_symbol, symbol AS new_symbol,
       lag(name) OVER coin AS old_name, name AS new_name
FROM $_observations
WINDOW coin AS (PARTITION BY id ORDER BY extracted_at)
QUALIFY row_number() OVER coin > 1 AND (old_symbol IS DISTINCT FROM symbol OR old_name IS DISTINCT FROM name)
