-- uses: uncovered_letter_bodies as flatten_input, flat_bars
SELECT symbol, timestamp, source, open, high, low, close, volume, fetch_date
FROM flat_bars
QUALIFY row_number() OVER (
    PARTITION BY fetch_date, symbol, timestamp, source ORDER BY result_pos DESC, bar_pos DESC) = 1
