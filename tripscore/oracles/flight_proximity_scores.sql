-- Every dated flight except 29 February scored for a trip around 15 September (ring day 258).
WITH placed AS (
  SELECT *, CASE WHEN month BETWEEN 1 AND 12 AND day >= 1 AND day <= [31,28,31,30,31,30,31,31,30,31,30,31][month]
                 THEN [0,31,59,90,120,151,181,212,243,273,304,334][month] + day END AS ring
  FROM flights WHERE month IS NOT NULL AND day IS NOT NULL),
kept AS (
  SELECT *, least(((ring - 258) % 365 + 365) % 365, ((258 - ring) % 365 + 365) % 365) AS days_away
  FROM placed WHERE ring IS NOT NULL)
SELECT year, month, day, airline, origin_airport, destination_airport, cancelled,
       CAST(days_away AS INTEGER) AS distance_days,
       CAST(CASE WHEN cancelled = 1 THEN 400000
                 ELSE (COALESCE(departure_delay, 0) + 50) * (100 + 30 * days_away) - 5000
                      + 130*COALESCE(weather_delay,0) + 30*COALESCE(late_aircraft_delay,0) + 70*COALESCE(airline_delay,0)
                      + 55*COALESCE(security_delay,0) + 95*COALESCE(air_system_delay,0) END AS DOUBLE) / 100.0 AS score
FROM kept
