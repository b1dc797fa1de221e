-- uses: symbols_expand
SELECT run_id, run_ts, position, symbol, source,
       NOT (only_alpha OR only_yahoo OR only_finnhub)
           OR CASE source WHEN 'alpha_vantage' THEN only_alpha WHEN 'yahoo' THEN only_yahoo ELSE only_finnhub END
           AS selected,
       head || url_encode(symbol) || tail AS target
FROM symbols_expand
JOIN fetch_runs USING (run_id),
     (VALUES ('alpha_vantage', '/query?function=TIME_SERIES_DAILY&symbol=', ''),
             ('yahoo', '/v8/finance/chart/', ''),
             ('finnhub', '/api/v1/stock/candle?symbol=', '&resolution=D&count=100')) AS providers(source, head, tail)
