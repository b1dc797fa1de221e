-- uses: newest_document_bars
SELECT symbol, source,
       count(*) FILTER (in_raw AND in_store AND same) AS same_count,
       count(*) FILTER (in_raw AND in_store AND NOT same) AS differing_count,
       count(*) FILTER (NOT in_store) AS only_raw, count(*) FILTER (NOT in_raw) AS only_stored
FROM (
    SELECT symbol, source, raw.ingestion_time IS NOT NULL AS in_raw, kept.ingestion_time IS NOT NULL AS in_store,
           (raw.open, raw.high, raw.low, raw.close, raw.volume)
               IS NOT DISTINCT FROM (kept.open, kept.high, kept.low, kept.close, kept.volume) AS same
    FROM newest_document_bars AS raw
    FULL JOIN stored_bars AS kept USING (symbol, timestamp, source)
    WHERE timestamp IS NOT NULL
)
GROUP BY symbol, source
