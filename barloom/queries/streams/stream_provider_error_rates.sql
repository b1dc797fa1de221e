-- uses: judged_responses
SELECT source, window_start, count(*) AS calls, count(reason) AS errors,
       count(*) FILTER (http_status = 429) AS throttled, errors / calls AS error_rate
FROM (
    SELECT *, to_timestamp(floor(epoch_us(fetched_at) / 300000000) * 300 - unnest([0, 300, 600])) AS window_start
    FROM judged_responses
)
GROUP BY source, window_start
