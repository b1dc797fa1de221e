-- uses: bars_alpha
SELECT date_key, timestamp, count(*) AS bars FROM bars_alpha GROUP BY date_key, timestamp
