-- Per route: flights, cancelled share, mean departure delay and mean score.
SELECT origin_airport, destination_airport, COUNT(*) AS n_flights,
       CAST(COUNT(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / COUNT(*) AS cancel_rate,
       AVG(departure_delay) AS mean_departure_delay, CAST(SUM(s) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * 100.0) AS mean_score
FROM (SELECT *, CASE WHEN cancelled = 1 THEN 400000 ELSE 100*COALESCE(departure_delay,0) + 130*COALESCE(weather_delay,0) + 30*COALESCE(late_aircraft_delay,0) + 70*COALESCE(airline_delay,0) + 55*COALESCE(security_delay,0) + 95*COALESCE(air_system_delay,0) END AS s FROM flights) t
GROUP BY origin_airport, destination_airport
