-- Per origin, the best day among days with at least 20 flights.
SELECT origin_airport, month, day, n_flights, mean_score FROM (
  SELECT *, RANK() OVER (PARTITION BY origin_airport ORDER BY mean_score) AS r FROM (
    SELECT origin_airport, month, day, COUNT(*) AS n_flights, CAST(SUM(s) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * 100.0) AS mean_score
    FROM (SELECT *, CASE WHEN cancelled = 1 THEN 400000 ELSE 100*COALESCE(departure_delay,0) + 130*COALESCE(weather_delay,0) + 30*COALESCE(late_aircraft_delay,0) + 70*COALESCE(airline_delay,0) + 55*COALESCE(security_delay,0) + 95*COALESCE(air_system_delay,0) END AS s FROM flights WHERE month IS NOT NULL AND day IS NOT NULL) t
    GROUP BY origin_airport, month, day) g
  WHERE n_flights >= 20) d
WHERE r = 1
