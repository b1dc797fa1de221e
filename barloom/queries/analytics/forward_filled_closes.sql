-- uses: daily_closes
SELECT wanted.symbol, wanted.source, wanted.day, known.close, known.day AS close_day, known.day < wanted.day AS filled
FROM (
    SELECT symbol, source, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily_closes GROUP BY symbol, source
) AS wanted
ASOF JOIN daily_closes AS known ON wanted.symbol = known.symbol AND wanted.source = known.source AND wanted.day >= known.day
WHERE isodow(wanted.day) <= 5
