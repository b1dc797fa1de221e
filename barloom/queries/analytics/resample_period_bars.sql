-- uses: usable_bars
SELECT symbol, source, period, date_trunc(period, day)::DATE AS period_start,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
       (sum(volume) FILTER (volume >= 0))::BIGINT AS volume, count(DISTINCT day)::INT AS days_traded
FROM (SELECT *, unnest(['week', 'month']) AS period FROM usable_bars)
GROUP BY symbol, source, period, period_start
