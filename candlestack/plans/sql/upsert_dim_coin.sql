WITH b AS (SELECT * FROM tidy_batches WHERE batch_file = (
    SELECT batch_file FROM tidy_batches ORDER BY batch_modified_at DESC, batch_file DESC LIMIT 1)),
m AS (SELECT DISTINCT coin_id AS coin_code, symbol, name FROM b WHERE coin_id IS NOT NULL),
floor AS (SELECT greatest(COALESCE((SELECT max(coin_key) FROM warehouse_coins), 0),
                          COALESCE((SELECT max(coin_key) FROM warehouse_candles), 0)) AS k)
SELECT c.coin_key, c.coin_code, COALESCE(m.symbol, c.symbol) AS symbol, COALESCE(m.name, c.name) AS name
FROM warehouse_coins c LEFT JOIN m ON m.coin_code = c.coin_code
UNION ALL
SELECT (SELECT k FROM floor) + row_number() OVER (ORDER BY coin_code COLLATE "binary"), coin_code, symbol, name
FROM m WHERE coin_code NOT IN (SELECT coin_code FROM warehouse_coins)
