SELECT vs_currency AS currency_code, count(*)::BIGINT AS rows
FROM tidy_batches WHERE vs_currency IS NOT NULL GROUP BY 1
