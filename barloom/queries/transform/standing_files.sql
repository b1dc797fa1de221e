-- uses: located_writes
SELECT * FROM located_writes
QUALIFY row_number() OVER (PARTITION BY path ORDER BY written_at DESC, write_id DESC) = 1 AND payload <> ''
