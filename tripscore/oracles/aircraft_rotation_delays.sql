-- Legs and late-aircraft delay per aircraft and day.
SELECT tail_number, year, month, day, COUNT(*) AS n_legs,
       COUNT(*) FILTER (WHERE late_aircraft_delay > 0) AS n_late_legs,
       CAST(COALESCE(SUM(late_aircraft_delay), 0) AS BIGINT) AS late_aircraft_minutes,
       MIN(scheduled_departure) AS first_departure
FROM flights
WHERE tail_number IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND cancelled = 0
GROUP BY tail_number, year, month, day
