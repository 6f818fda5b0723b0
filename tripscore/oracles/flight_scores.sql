-- Every flight row with its score.
SELECT year, month, day, airline, flight_number, origin_airport, destination_airport, cancelled,
       CAST(CASE WHEN cancelled = 1 THEN 400000 ELSE 100*COALESCE(departure_delay,0) + 130*COALESCE(weather_delay,0) + 30*COALESCE(late_aircraft_delay,0) + 70*COALESCE(airline_delay,0) + 55*COALESCE(security_delay,0) + 95*COALESCE(air_system_delay,0) END AS DOUBLE) / 100.0 AS score
FROM flights
