-- Cancelled share per dated day.
SELECT year, month, day, COUNT(*) AS n_flights, COUNT(*) FILTER (WHERE cancelled = 1) AS n_cancelled,
       CAST(COUNT(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / COUNT(*) AS cancel_rate
FROM flights WHERE month IS NOT NULL AND day IS NOT NULL
GROUP BY year, month, day
