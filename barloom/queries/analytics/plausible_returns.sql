-- uses: daily_returns
SELECT symbol, day, log_return FROM daily_returns WHERE source = 'alpha_vantage' AND abs(log_return) <= 0.4
