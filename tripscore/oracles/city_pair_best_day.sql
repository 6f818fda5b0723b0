-- Per city pair, the best days, through exact matches of flight codes to upper-cased airport codes.
WITH a AS (SELECT upper(iata_code) AS code, upper(city) AS city, upper(state) AS state FROM airports)
SELECT origin_city, origin_state, destination_city, destination_state, month, day, n_flights, mean_score FROM (
  SELECT o.city AS origin_city, o.state AS origin_state, d.city AS destination_city, d.state AS destination_state,
         f.month, f.day, COUNT(*) AS n_flights, CAST(SUM(s) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * 100.0) AS mean_score,
         RANK() OVER (PARTITION BY o.city, o.state, d.city, d.state ORDER BY CAST(SUM(s) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * 100.0)) AS r
  FROM (SELECT *, CASE WHEN cancelled = 1 THEN 400000 ELSE 100*COALESCE(departure_delay,0) + 130*COALESCE(weather_delay,0) + 30*COALESCE(late_aircraft_delay,0) + 70*COALESCE(airline_delay,0) + 55*COALESCE(security_delay,0) + 95*COALESCE(air_system_delay,0) END AS s FROM flights WHERE month IS NOT NULL AND day IS NOT NULL) f
  JOIN a o ON f.origin_airport = o.code JOIN a d ON f.destination_airport = d.code
  GROUP BY o.city, o.state, d.city, d.state, f.month, f.day) g
WHERE r = 1
