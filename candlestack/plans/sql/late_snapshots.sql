WITH r AS (
  SELECT snapshot_id, coin_id, landed_at,
         CASE WHEN regexp_full_match(extracted_at_utc, '[0-9]{8}T[0-9]{6}Z')
              THEN try_strptime(extracted_at_utc, '%Y%m%dT%H%M%SZ') END AS run
  FROM raw_snapshots
)
SELECT snapshot_id, coin_id, ((epoch_us(landed_at) - epoch_us(run)) // 1000000)::BIGINT AS lag_seconds
FROM r WHERE run IS NOT NULL AND epoch_us(landed_at) - epoch_us(run) > 3600000000::BIGINT
