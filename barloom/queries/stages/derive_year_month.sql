SELECT *, year(timestamp AT TIME ZONE 'UTC')::INT AS year, month(timestamp AT TIME ZONE 'UTC')::INT AS month
FROM stored_bars
