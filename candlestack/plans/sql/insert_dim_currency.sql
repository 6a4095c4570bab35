WITH b AS (SELECT * FROM tidy_batches WHERE batch_file = (
    SELECT batch_file FROM tidy_batches ORDER BY batch_modified_at DESC, batch_file DESC LIMIT 1)),
floor AS (SELECT greatest(COALESCE((SELECT max(currency_key) FROM warehouse_currencies), 0),
                          COALESCE((SELECT max(currency_key) FROM warehouse_candles), 0)) AS k),
new AS (SELECT DISTINCT vs_currency AS currency_code FROM b
        WHERE vs_currency IS NOT NULL AND vs_currency NOT IN (SELECT currency_code FROM warehouse_currencies))
SELECT currency_key, currency_code FROM warehouse_currencies
UNION ALL
SELECT (SELECT k FROM floor) + row_number() OVER (ORDER BY currency_code COLLATE "binary"), currency_code FROM new
