WITH v AS (
  SELECT DISTINCT e AS epoch_ms FROM (
    SELECT unnest([c.open_time, c.close_time]) AS e
    FROM (SELECT unnest(market_data) AS c FROM raw_snapshots WHERE len(market_data) > 0)
  ) WHERE e IS NOT NULL
)
SELECT epoch_ms, strftime(make_timestamp((epoch_ms // 1000) * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS iso FROM v
