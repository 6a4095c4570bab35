WITH r AS (
  SELECT s.coin_slug, COALESCE(p.pair, upper(s.coin_slug) || 'USDT') AS pair
  FROM (SELECT DISTINCT coin_slug FROM kline_payloads) s
  LEFT JOIN coin_pairs p ON p.coin_slug = s.coin_slug
)
SELECT coin_slug, lower(replace(pair, 'USDT', '')) AS symbol,
       upper(substr(coin_slug, 1, 1)) || lower(substr(coin_slug, 2)) AS name
FROM r
