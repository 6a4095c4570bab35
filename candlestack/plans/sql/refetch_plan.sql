WITH o AS (
  SELECT DISTINCT coin_id, vs_currency, CASE
    WHEN regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
      THEN try_strptime(open_time, '%Y-%m-%dT%H:%M:%SZ')
    WHEN regexp_full_match(open_time, '-?[0-9]+') THEN make_timestamp((open_time::BIGINT // 1000) * 1000000)
  END AS t
  FROM tidy_batches WHERE coin_id IS NOT NULL AND vs_currency IS NOT NULL
), h AS (
  SELECT * FROM o WHERE t IS NOT NULL AND minute(t) = 0 AND second(t) = 0
), n AS (
  SELECT *, lead(t) OVER (PARTITION BY coin_id, vs_currency ORDER BY t) AS nxt FROM h
), g AS (
  SELECT coin_id, vs_currency, t + INTERVAL 1 HOUR AS gap_start,
         (epoch_us(nxt) - epoch_us(t)) // 3600000000 - 1 AS missing
  FROM n WHERE nxt > t + INTERVAL 1 HOUR
), c AS (
  SELECT coin_id, vs_currency, gap_start, missing, unnest(generate_series(0, missing - 1, 1000)) AS off FROM g
)
SELECT coin_id, vs_currency, gap_start + to_hours(off) AS start_time,
       (epoch_us(gap_start + to_hours(off)) // 1000)::BIGINT AS start_ms,
       least(1000, missing - off)::INT AS row_limit
FROM c
