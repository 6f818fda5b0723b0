-- Per route, the airlines with the lowest mean score.
SELECT origin_airport, destination_airport, airline, n_flights, mean_score FROM (
  SELECT origin_airport, destination_airport, airline, COUNT(*) AS n_flights, CAST(SUM(s) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * 100.0) AS mean_score,
         RANK() OVER (PARTITION BY origin_airport, destination_airport ORDER BY CAST(SUM(s) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * 100.0)) AS r
  FROM (SELECT *, CASE WHEN cancelled = 1 THEN 400000 ELSE 100*COALESCE(departure_delay,0) + 130*COALESCE(weather_delay,0) + 30*COALESCE(late_aircraft_delay,0) + 70*COALESCE(airline_delay,0) + 55*COALESCE(security_delay,0) + 95*COALESCE(air_system_delay,0) END AS s FROM flights WHERE month IS NOT NULL AND day IS NOT NULL) t
  GROUP BY origin_airport, destination_airport, airline) d
WHERE r = 1
