-- Delay minutes per cause for each airline.
SELECT airline, COUNT(*) AS n_flights, COUNT(weather_delay) AS n_with_causes,
       CAST(COALESCE(SUM(weather_delay), 0) AS BIGINT) AS weather_delay,
       CAST(COALESCE(SUM(late_aircraft_delay), 0) AS BIGINT) AS late_aircraft_delay,
       CAST(COALESCE(SUM(airline_delay), 0) AS BIGINT) AS airline_delay,
       CAST(COALESCE(SUM(security_delay), 0) AS BIGINT) AS security_delay,
       CAST(COALESCE(SUM(air_system_delay), 0) AS BIGINT) AS air_system_delay
FROM flights GROUP BY airline
