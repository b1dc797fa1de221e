-- uses: latest_staged_bars
SELECT staged.* EXCLUDE (year, month), CASE WHEN kept.symbol IS NULL THEN 'insert' ELSE 'update' END AS change,
       kept.open AS old_open, kept.high AS old_high, kept.low AS old_low, kept.close AS old_close,
       kept.volume AS old_volume
FROM latest_staged_bars AS staged
LEFT JOIN stored_bars AS kept
  ON staged.symbol = kept.symbol AND staged.source = kept.source
 AND staged.timestamp IS NOT DISTINCT FROM kept.timestamp
WHERE kept.symbol IS NULL
   OR (kept.ingestion_time <= staged.ingestion_time
       AND (staged.open, staged.high, staged.low, staged.close, staged.volume)
           IS DISTINCT FROM (kept.open, kept.high, kept.low, kept.close, kept.volume))
