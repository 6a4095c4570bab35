WITH c AS (SELECT coin_id, count(*) AS rows FROM tidy_batches WHERE coin_id IS NOT NULL GROUP BY coin_id),
n AS (SELECT sum(rows) AS total FROM c)
SELECT coin_id, rows::BIGINT AS rows, rows::DOUBLE / total::DOUBLE AS share
FROM c, n WHERE rows::DOUBLE / total::DOUBLE >= 0.01
