-- uses: backfill_bars_job
SELECT * EXCLUDE (year, month) FROM backfill_bars_job
