SELECT run_id, (generate_subscripts(symbols, 1) - 1)::INT AS position, unnest(symbols) AS symbol
FROM (
    SELECT run_id,
           CASE WHEN coalesce(symbol_list, '') = ''
                THEN (SELECT list(symbol ORDER BY position) FROM default_symbols)
                ELSE list_filter(
                    list_transform(
                        string_split(symbol_list, ','),
                        lambda piece: regexp_replace(piece, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')),
                    lambda piece: piece <> '')
           END AS symbols
    FROM fetch_runs
)
