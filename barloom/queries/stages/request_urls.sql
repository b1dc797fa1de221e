-- uses: request_plan
SELECT run_id, position, source, symbol,
       CASE source WHEN 'alpha_vantage' THEN 'https://www.alphavantage.co'
                   WHEN 'yahoo' THEN 'https://query1.finance.yahoo.com'
                   ELSE 'https://finnhub.io' END || target AS url
FROM request_plan
WHERE selected
