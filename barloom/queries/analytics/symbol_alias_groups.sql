-- uses: usable_bars
WITH RECURSIVE links AS (
    SELECT a.symbol, b.symbol AS other
    FROM usable_bars AS a
    JOIN usable_bars AS b USING (timestamp, source, open, high, low, close, volume)
    WHERE volume > 0 AND a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol
    HAVING count(*) >= 3
), reached AS (
    SELECT DISTINCT symbol, symbol AS other FROM stored_bars
    UNION
    SELECT reached.symbol, links.other FROM reached JOIN links ON reached.other = links.symbol
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
