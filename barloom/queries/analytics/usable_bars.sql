-- uses: usable_closes
SELECT * FROM usable_closes
WHERE isfinite(open) AND open > 0 AND isfinite(high) AND high > 0 AND isfinite(low) AND low > 0
