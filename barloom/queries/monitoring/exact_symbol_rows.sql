SELECT source, symbol, count(*) AS symbol_rows, sum(count(*)) OVER (PARTITION BY source)::BIGINT AS source_rows
FROM responses
GROUP BY source, symbol
