-- uses: symbol_status_wide
SELECT run_id, (run_ts AT TIME ZONE 'UTC')::DATE AS run_date,
       strftime(coalesce(max(fetched_at), run_ts) AT TIME ZONE 'UTC', 'checkpoints/checkpoint_%Y%m%dT%H%M%SZ.json')
           AS storage_key,
       count(position) AS total,
       count(*) FILTER (alpha_status = 'ok' AND yahoo_status = 'ok' AND finnhub_status = 'ok') AS fetched,
       total - fetched AS errors,
       count(*) FILTER ('error' NOT IN (alpha_status, yahoo_status, finnhub_status)) AS fetched_selected
FROM fetch_runs
LEFT JOIN symbol_status_wide USING (run_id)
GROUP BY run_id, run_ts
