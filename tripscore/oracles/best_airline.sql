-- Best airline for the default trip: from the busiest origin (ties: smallest code), any date,
-- plain scores in hundredths over dated flights, lowest mean kept with ties.
WITH top AS (
  SELECT upper(origin_airport) AS code FROM flights GROUP BY origin_airport
  ORDER BY COUNT(*) DESC, origin_airport LIMIT 1),
origin AS (SELECT code FROM top WHERE code IN (SELECT upper(iata_code) FROM airports)),
scored AS (
  SELECT airline AS grp,
         CASE WHEN cancelled = 1 THEN 400000
              ELSE 100*COALESCE(departure_delay, 0)
                   + 130*COALESCE(weather_delay,0) + 30*COALESCE(late_aircraft_delay,0) + 70*COALESCE(airline_delay,0)
                   + 55*COALESCE(security_delay,0) + 95*COALESCE(air_system_delay,0) END AS s
  FROM flights WHERE origin_airport IN (SELECT code FROM origin) AND month IS NOT NULL AND day IS NOT NULL),
grouped AS (
  SELECT grp, COUNT(*) AS n_flights, CAST(SUM(s) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * 100.0) AS mean_score
  FROM scored GROUP BY grp)
SELECT grp AS airline, n_flights, mean_score FROM (
  SELECT *, RANK() OVER (ORDER BY mean_score) AS r FROM grouped) g
WHERE r = 1
