-- Rows reported more than 7 days after their flight date at midnight UTC; impossible dates excluded.
WITH dated AS (
  SELECT *, make_timestamp(year, month, day, 0, 0, 0) AS flight_time
  FROM flights
  WHERE month BETWEEN 1 AND 12 AND day >= 1
    AND day <= CASE WHEN month = 2 AND year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0) THEN 29
                    ELSE [31,28,31,30,31,30,31,31,30,31,30,31][month] END),
lagged AS (
  SELECT *, epoch_us(CAST(reported_at AS TIMESTAMP)) - epoch_us(flight_time) AS lag_us FROM dated)
SELECT year, month, day, airline, flight_number, origin_airport, reported_at,
       CAST(floor(lag_us / 86400000000) AS INTEGER) AS lag_days
FROM lagged WHERE lag_us > 7 * 86400000000
