-- uses: fetch_status
SELECT run_id, position, symbol,
       max(status) FILTER (source = 'alpha_vantage') AS alpha_status,
       max(status) FILTER (source = 'yahoo') AS yahoo_status,
       max(status) FILTER (source = 'finnhub') AS finnhub_status,
       max(error) FILTER (source = 'alpha_vantage') AS alpha_error,
       max(error) FILTER (source = 'yahoo') AS yahoo_error,
       max(error) FILTER (source = 'finnhub') AS finnhub_error,
       max(fetched_at) AS fetched_at
FROM fetch_status
GROUP BY run_id, position, symbol
