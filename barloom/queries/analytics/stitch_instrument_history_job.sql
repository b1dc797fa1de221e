-- uses: symbol_alias_groups
WITH ranked AS (
    SELECT symbol, row_number() OVER by_age AS rank, first(symbol) OVER by_age AS current_symbol
    FROM symbol_alias_groups
    JOIN (SELECT symbol, max((timestamp AT TIME ZONE 'UTC')::DATE) AS last_day FROM stored_bars GROUP BY ALL)
    USING (symbol)
    WINDOW by_age AS (PARTITION BY group_symbol ORDER BY last_day DESC NULLS LAST, symbol)
)
SELECT current_symbol, timestamp, source, symbol AS original_symbol, open, high, low, close, volume,
       count(*) OVER (PARTITION BY current_symbol, timestamp, source) AS candidates
FROM stored_bars JOIN ranked USING (symbol)
WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY current_symbol, timestamp, source
    ORDER BY len(list_filter([open, high, low, close], lambda price: isfinite(price) AND price > 0)) < 4, rank) = 1
