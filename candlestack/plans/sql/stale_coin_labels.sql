WITH b AS (SELECT * FROM tidy_batches WHERE batch_file = (
    SELECT batch_file FROM tidy_batches ORDER BY batch_modified_at DESC, batch_file DESC LIMIT 1)),
m AS (SELECT DISTINCT coin_id AS coin_code, symbol, name FROM b WHERE coin_id IS NOT NULL),
one AS (SELECT coin_code, min(symbol) AS batch_symbol, min(name) AS batch_name FROM m
        GROUP BY coin_code HAVING count(*) = 1)
SELECT c.coin_code, c.symbol AS stored_symbol, c.name AS stored_name, o.batch_symbol, o.batch_name
FROM warehouse_coins c JOIN one o ON o.coin_code = c.coin_code
WHERE c.symbol IS DISTINCT FROM o.batch_symbol OR c.name IS DISTINCT FROM o.batch_name
