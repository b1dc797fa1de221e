WITH closes AS (
    SELECT DISTINCT * FROM staged_bars WHERE timestamp IS NOT NULL AND isfinite(close) AND close > 0
)
SELECT alpha.row_id AS alpha_row_id, finnhub.row_id AS finnhub_row_id, alpha.symbol, alpha.timestamp,
       alpha.close AS alpha_close, finnhub.close AS finnhub_close, finnhub.close / alpha.close - 1 AS deviation
FROM closes AS alpha
LEFT JOIN (SELECT * FROM closes WHERE source = 'finnhub') AS finnhub
  ON alpha.symbol = finnhub.symbol AND alpha.timestamp = finnhub.timestamp
 AND finnhub.ingestion_time BETWEEN alpha.ingestion_time - INTERVAL 1 HOUR AND alpha.ingestion_time + INTERVAL 1 HOUR
WHERE alpha.source = 'alpha_vantage'
