-- uses: document_bars
SELECT source, fetch_date, symbol,
       CASE WHEN NOT is_json THEN 'invalid_json' WHEN bars = 0 THEN 'no_bars'
            WHEN null_times + null_values + repeated_times > 0 THEN 'damaged' ELSE 'clean' END AS verdict,
       bars, null_times, null_values, repeated_times
FROM (
    SELECT source, fetch_date, symbol, is_json, count(bar_pos) AS bars,
           count(bar_pos) - count(timestamp) AS null_times,
           count(bar_pos) FILTER (list_count([open, high, low, close, volume]) < 5) AS null_values,
           count(timestamp) - count(DISTINCT timestamp) AS repeated_times
    FROM (SELECT source, fetch_date, symbol, json_valid(payload) AS is_json FROM standing_documents)
    LEFT JOIN document_bars USING (source, fetch_date, symbol)
    GROUP BY ALL
)
