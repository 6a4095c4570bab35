WITH m AS (SELECT DISTINCT coin_id, symbol, name FROM tidy_batches WHERE coin_id IS NOT NULL)
SELECT coin_id, symbol, name, (count(*) OVER (PARTITION BY coin_id))::BIGINT AS label_count FROM m
