-- Best day for the default trip: from the busiest origin (ties: smallest code), around 15 September,
-- proximity scores in hundredths, lowest mean over the kept flights, ties kept.
WITH top AS (
  SELECT upper(origin_airport) AS code FROM flights GROUP BY origin_airport
  ORDER BY COUNT(*) DESC, origin_airport LIMIT 1),
origin AS (SELECT code FROM top WHERE code IN (SELECT upper(iata_code) FROM airports)),
placed AS (
  SELECT f.*,
         CASE WHEN f.month BETWEEN 1 AND 12 AND f.day >= 1
                   AND f.day <= [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][f.month]
              THEN [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][f.month] + f.day END AS ring
  FROM flights f WHERE f.origin_airport IN (SELECT code FROM origin)
    AND f.month IS NOT NULL AND f.day IS NOT NULL),
kept AS (
  SELECT *, least(((ring - 258) % 365 + 365) % 365, ((258 - ring) % 365 + 365) % 365) AS days_away
  FROM placed WHERE ring IS NOT NULL),
scored AS (
  SELECT month, day,
         CASE WHEN cancelled = 1 THEN 400000
              ELSE (COALESCE(departure_delay, 0) + 50) * (100 + 30 * days_away) - 5000
                   + 130*COALESCE(weather_delay,0) + 30*COALESCE(late_aircraft_delay,0) + 70*COALESCE(airline_delay,0)
                   + 55*COALESCE(security_delay,0) + 95*COALESCE(air_system_delay,0) END AS s
  FROM kept WHERE days_away <= 10),
daily AS (
  SELECT month, day, COUNT(*) AS n_flights, CAST(SUM(s) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * 100.0) AS mean_score
  FROM scored GROUP BY month, day)
SELECT month, day, n_flights, mean_score FROM (
  SELECT *, RANK() OVER (ORDER BY mean_score) AS r FROM daily) d
WHERE r = 1
