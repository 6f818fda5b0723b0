-- Nearest-rank median and 90th percentile departure delay per origin.
WITH v AS (
  SELECT origin_airport, departure_delay,
         ROW_NUMBER() OVER (PARTITION BY origin_airport ORDER BY departure_delay) AS pos,
         COUNT(*) OVER (PARTITION BY origin_airport) AS n
  FROM flights WHERE cancelled = 0 AND departure_delay IS NOT NULL)
SELECT origin_airport, MAX(n) AS n_flights,
       CAST(MAX(departure_delay) FILTER (WHERE pos = (n + 1) // 2) AS INTEGER) AS p50,
       CAST(MAX(departure_delay) FILTER (WHERE pos = (9 * n + 9) // 10) AS INTEGER) AS p90
FROM v GROUP BY origin_airport
