-- uses: judged_responses
SELECT source, fetch_date, count(*) AS calls, count(*) FILTER (status = 'ok') AS ok_calls,
       count(*) FILTER (reason = 'no_credential') AS no_credential,
       count(*) FILTER (reason = 'transport') AS transport,
       count(*) FILTER (reason = 'http') AS http,
       count(*) FILTER (reason = 'not_json') AS not_json,
       count(*) FILTER (reason = 'shape') AS shape,
       ok_calls / calls AS ok_rate, count(DISTINCT symbol) AS symbols,
       ok_calls - count(DISTINCT symbol) FILTER (status = 'ok') AS redundant_calls
FROM judged_responses
GROUP BY source, fetch_date
