-- uses: symbol_status_wide
SELECT * EXCLUDE (fetched_at) FROM symbol_status_wide
