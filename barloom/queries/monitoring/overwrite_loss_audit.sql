-- uses: latest_staged_bars, derive_year_month
SELECT kept.symbol, kept.year, kept.month, kept.source, count(*) AS stored_count,
       count(*) FILTER (staged.symbol IS NULL) AS lost_count,
       min(kept.timestamp) FILTER (staged.symbol IS NULL) AS first_lost,
       max(kept.timestamp) FILTER (staged.symbol IS NULL) AS last_lost,
       NOT bool_or(list_contains(touched.sources, kept.source)) AS source_absent
FROM derive_year_month AS kept
JOIN (SELECT symbol, year, month, list(DISTINCT source) AS sources FROM latest_staged_bars GROUP BY ALL) AS touched
  ON kept.symbol = touched.symbol
 AND kept.year IS NOT DISTINCT FROM touched.year AND kept.month IS NOT DISTINCT FROM touched.month
LEFT JOIN latest_staged_bars AS staged
  ON kept.symbol = staged.symbol AND kept.source = staged.source
 AND kept.timestamp IS NOT DISTINCT FROM staged.timestamp
GROUP BY ALL
HAVING lost_count > 0
