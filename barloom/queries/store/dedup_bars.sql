-- uses: latest_staged_bars
SELECT *, (
    SELECT count(DISTINCT row_id) FROM staged_bars AS version
    WHERE version.symbol = bar.symbol AND version.source = bar.source
      AND version.timestamp IS NOT DISTINCT FROM bar.timestamp) AS versions
FROM latest_staged_bars AS bar
