-- Flight rows delivered more than once.
SELECT year, month, day, airline, flight_number, origin_airport, destination_airport, reported_at, n_rows
FROM (SELECT *, COUNT(*) AS n_rows FROM flights GROUP BY ALL) g WHERE n_rows > 1
