-- Counts and delay sums per route, airline, calendar day and cancelled flag.
SELECT origin_airport, destination_airport, airline, month, day, cancelled, COUNT(*) AS n_flights,
       CAST(SUM(COALESCE(departure_delay, 0)) AS BIGINT) AS sum_departure_delay,
       CAST(SUM(130*COALESCE(weather_delay,0) + 30*COALESCE(late_aircraft_delay,0) + 70*COALESCE(airline_delay,0)
                + 55*COALESCE(security_delay,0) + 95*COALESCE(air_system_delay,0)) AS BIGINT) AS sum_cause_hundredths
FROM flights WHERE month IS NOT NULL AND day IS NOT NULL
GROUP BY origin_airport, destination_airport, airline, month, day, cancelled
