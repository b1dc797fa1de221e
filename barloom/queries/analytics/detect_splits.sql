-- uses: usable_closes
WITH days AS (
    SELECT symbol, source, day, ln(arg_min(if(isfinite(open) AND open > 0, open, close), timestamp)) AS opened,
           ln(arg_max(close, timestamp)) AS closed, ln(sum(volume) FILTER (volume > 0)) AS traded
    FROM usable_closes GROUP BY ALL
), steps AS (
    SELECT symbol, source, day, traded, opened - lag(closed) OVER series AS gap, exp(abs(gap)) AS ratio,
           abs(lag(closed) OVER series - lag(closed, 2) OVER series) < abs(gap) / 2
               AND abs(closed - opened) < abs(gap) / 2
               AND abs(lead(closed) OVER series - closed) < abs(gap) / 2 AS lasting,
           avg(traded) OVER (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS traded_before,
           avg(traded) OVER (series ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS traded_after
    FROM days
    WINDOW series AS (PARTITION BY symbol, source ORDER BY day)
), jumps AS (
    SELECT *, median(abs(gap)) OVER (PARTITION BY symbol, source) AS usual_move,
           CASE WHEN (traded_before - traded_after) * sign(gap) >= abs(gap) / 2 THEN greatest(0.06, 6 * usual_move)
                WHEN traded - greatest(traded_before, traded_after) >= 1 THEN least(0.06, 2 * usual_move)
                ELSE 0.06 END AS allowed
    FROM steps
    QUALIFY lasting AND ratio >= 1.5
), choices AS (
    SELECT *, if(digits < 10, digits, digits * 10 ** greatest(floor(log10(ratio)) - 1, 0)) AS usual,
           abs(ln(ratio / usual)) AS miss,
           CASE WHEN miss <= allowed THEN usual WHEN abs(ratio - round(ratio)) <= 0.05 THEN round(ratio) END AS factor
    FROM jumps, unnest([2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 60, 80, 100]) AS factors(digits)
    QUALIFY row_number() OVER (PARTITION BY symbol, source, day ORDER BY miss, usual) = 1
)
SELECT symbol, day, if(gap < 0, 1, factor)::INT AS old_shares, if(gap < 0, factor, 1)::INT AS new_shares,
       count(*)::INT AS providers
FROM choices
WHERE factor IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
