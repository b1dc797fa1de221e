-- Reads flatten_input, which the statement that uses this one names.
WITH parsed AS (
    SELECT source, fetch_date, symbol, write_id, written_at, CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM flatten_input
), results AS (
    SELECT * EXCLUDE (doc, items), generate_subscripts(items, 1) - 1 AS result_pos, unnest(items) AS item
    FROM (SELECT *, json_extract(doc, '$.chart.result[*]') AS items FROM parsed WHERE source = 'yahoo')
), days AS (
    SELECT parsed.* EXCLUDE (doc), day.key, day.value, day.id
    FROM parsed, json_each(doc, '$."Time Series (Daily)"') AS day
    WHERE source = 'alpha_vantage' AND day.type = 'OBJECT' AND json_type(doc, '$."Time Series (Daily)"') = 'OBJECT'
)
SELECT * EXCLUDE (item),
       json_extract_string(item, '$.timestamp[*]') AS t,
       json_extract_string(item, '$.indicators.quote[0].open[*]') AS o,
       json_extract_string(item, '$.indicators.quote[0].high[*]') AS h,
       json_extract_string(item, '$.indicators.quote[0].low[*]') AS l,
       json_extract_string(item, '$.indicators.quote[0].close[*]') AS c,
       json_extract_string(item, '$.indicators.quote[0].volume[*]') AS v,
       json_type(item, ['$.timestamp', '$.indicators.quote[0].open', '$.indicators.quote[0].high',
                        '$.indicators.quote[0].low', '$.indicators.quote[0].close',
                        '$.indicators.quote[0].volume']) AS kinds
FROM results
UNION ALL
SELECT * EXCLUDE (doc), 0,
       json_extract_string(doc, '$.t[*]'), json_extract_string(doc, '$.o[*]'), json_extract_string(doc, '$.h[*]'),
       json_extract_string(doc, '$.l[*]'), json_extract_string(doc, '$.c[*]'), json_extract_string(doc, '$.v[*]'),
       json_type(doc, ['$.t', '$.o', '$.h', '$.l', '$.c', '$.v'])
FROM parsed
WHERE source = 'finnhub' AND json_extract_string(doc, '$.s') = 'ok'
UNION ALL
SELECT source, fetch_date, symbol, write_id, written_at, 0, list(key ORDER BY id),
       list(json_extract_string(value, '$."1. open"') ORDER BY id),
       list(json_extract_string(value, '$."2. high"') ORDER BY id),
       list(json_extract_string(value, '$."3. low"') ORDER BY id),
       list(json_extract_string(value, '$."4. close"') ORDER BY id),
       list(json_extract_string(value, '$."5. volume"') ORDER BY id),
       repeat(['ARRAY'], 6)
FROM days
GROUP BY source, fetch_date, symbol, write_id, written_at
