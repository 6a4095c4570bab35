WITH v AS (SELECT unnest([open_time, close_time]) AS x FROM tidy_batches),
i AS (
  SELECT CASE
    WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
      THEN try_strptime(x, '%Y-%m-%dT%H:%M:%SZ')
    WHEN regexp_full_match(x, '-?[0-9]+') THEN make_timestamp((x::BIGINT // 1000) * 1000000)
  END AS ts_utc FROM v
)
SELECT DISTINCT ts_utc, (epoch_us(ts_utc) // 1000000)::BIGINT AS time_id FROM i WHERE ts_utc IS NOT NULL
