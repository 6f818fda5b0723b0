-- Every distinct request's best airline by brute force: its resolved code sets and days applied to
-- raw flight rows, proximity scores around an anchor, lowest mean per airline kept with ties; failed
-- requests give one row with nulls, ok requests without kept flights get status no_flights.
WITH resolved AS (
  WITH r AS (SELECT DISTINCT ON (request_id) *, replace(dates, ' ', '') AS t FROM trip_requests),
  ap AS (SELECT DISTINCT upper(iata_code) AS code, upper(city) AS city, upper(state) AS state FROM airports),
  al AS (SELECT DISTINCT upper(iata_code) AS code, upper(airline) AS name FROM airlines),
  typed AS (
    SELECT request_id, 'origin' AS role, unnest(string_split(replace(upper(origin_codes), ' ', ''), ',')) AS code
    FROM r WHERE origin_city IS NULL AND origin_codes IS NOT NULL AND origin_codes <> ''
    UNION ALL
    SELECT request_id, 'destination', unnest(string_split(replace(upper(destination_codes), ' ', ''), ','))
    FROM r WHERE destination_city IS NULL AND destination_codes IS NOT NULL AND destination_codes <> ''
    UNION ALL
    SELECT request_id, 'airline', unnest(string_split(replace(upper(airline_codes), ' ', ''), ','))
    FROM r WHERE airline_name IS NULL AND airline_codes IS NOT NULL AND airline_codes <> ''),
  checked AS (
    SELECT request_id, role, code,
           CASE WHEN role = 'airline' THEN code IN (SELECT code FROM al) ELSE code IN (SELECT code FROM ap) END AS known
    FROM typed),
  by_codes AS (
    SELECT request_id, role, bool_and(known) AS all_known, list_sort(list_distinct(list(code))) AS codes
    FROM checked GROUP BY request_id, role),
  by_place AS (
    SELECT request_id, role, list_sort(list_distinct(list(code))) AS codes FROM (
      SELECT r.request_id, 'origin' AS role, ap.code FROM r JOIN ap ON ap.city = upper(r.origin_city) AND ap.state = upper(r.origin_state)
      UNION ALL
      SELECT r.request_id, 'destination', ap.code FROM r JOIN ap ON ap.city = upper(r.destination_city) AND ap.state = upper(r.destination_state)) p
    GROUP BY request_id, role),
  by_name AS (
    SELECT r.request_id, list_sort(list_distinct(list(al.code))) AS codes
    FROM r JOIN al ON contains(al.name, upper(r.airline_name)) WHERE r.airline_name IS NOT NULL
    GROUP BY r.request_id),
  sets AS (
    SELECT r.request_id, r.t,
      CASE WHEN r.origin_city IS NOT NULL THEN po.codes
           WHEN r.origin_codes IS NULL OR r.origin_codes = '' THEN CAST([] AS VARCHAR[])
           WHEN co.all_known THEN co.codes END AS origin_codes,
      CASE WHEN r.destination_city IS NOT NULL THEN pd.codes
           WHEN r.destination_codes IS NULL OR r.destination_codes = '' THEN CAST([] AS VARCHAR[])
           WHEN cd.all_known THEN cd.codes END AS destination_codes,
      CASE WHEN r.airline_name IS NOT NULL THEN n.codes
           WHEN r.airline_codes IS NULL OR r.airline_codes = '' THEN CAST([] AS VARCHAR[])
           WHEN ca.all_known THEN ca.codes END AS airline_codes
    FROM r
    LEFT JOIN by_place po ON po.request_id = r.request_id AND po.role = 'origin'
    LEFT JOIN by_place pd ON pd.request_id = r.request_id AND pd.role = 'destination'
    LEFT JOIN by_codes co ON co.request_id = r.request_id AND co.role = 'origin'
    LEFT JOIN by_codes cd ON cd.request_id = r.request_id AND cd.role = 'destination'
    LEFT JOIN by_codes ca ON ca.request_id = r.request_id AND ca.role = 'airline'
    LEFT JOIN by_name n ON n.request_id = r.request_id),
  moded AS (
    SELECT *,
      CASE WHEN t IS NULL OR t = '' THEN 'any'
           WHEN (regexp_full_match(t, '[0-9]{4}') AND CAST(t[1:2] AS INT) BETWEEN 1 AND 12 AND CAST(t[3:4] AS INT) BETWEEN 1 AND [31,28,31,30,31,30,31,31,30,31,30,31][CAST(t[1:2] AS INT)]) THEN 'around'
           WHEN regexp_full_match(t, '[0-9]{4},[0-9]{4}') AND (regexp_full_match(t[1:4], '[0-9]{4}') AND CAST(t[1:4][1:2] AS INT) BETWEEN 1 AND 12 AND CAST(t[1:4][3:4] AS INT) BETWEEN 1 AND [31,28,31,30,31,30,31,31,30,31,30,31][CAST(t[1:4][1:2] AS INT)]) AND (regexp_full_match(t[6:9], '[0-9]{4}') AND CAST(t[6:9][1:2] AS INT) BETWEEN 1 AND 12 AND CAST(t[6:9][3:4] AS INT) BETWEEN 1 AND [31,28,31,30,31,30,31,31,30,31,30,31][CAST(t[6:9][1:2] AS INT)]) THEN 'interval' END AS mode
    FROM sets)
  SELECT request_id,
    CASE WHEN origin_codes IS NULL THEN 'unknown_origin'
         WHEN destination_codes IS NULL THEN 'unknown_destination'
         WHEN airline_codes IS NULL THEN 'unknown_airline'
         WHEN mode IS NULL THEN 'invalid_dates' ELSE 'ok' END AS status,
    origin_codes, destination_codes, airline_codes, mode
  FROM moded
),
dates AS (
  SELECT DISTINCT ON (request_id) request_id, replace(dates, ' ', '') AS t FROM trip_requests),
ok AS (
  SELECT v.*,
    CASE WHEN v.mode = 'around' THEN CASE WHEN regexp_full_match(d.t, '[0-9]{4}') AND CAST(d.t[1:2] AS INT) BETWEEN 1 AND 12 AND CAST(d.t[3:4] AS INT) BETWEEN 1 AND [31,28,31,30,31,30,31,31,30,31,30,31][CAST(d.t[1:2] AS INT)] THEN [0,31,59,90,120,151,181,212,243,273,304,334][CAST(d.t[1:2] AS INT)] + CAST(d.t[3:4] AS INT) END END AS anchor,
    CASE WHEN v.mode = 'interval' THEN CASE WHEN regexp_full_match(d.t[1:4], '[0-9]{4}') AND CAST(d.t[1:4][1:2] AS INT) BETWEEN 1 AND 12 AND CAST(d.t[1:4][3:4] AS INT) BETWEEN 1 AND [31,28,31,30,31,30,31,31,30,31,30,31][CAST(d.t[1:4][1:2] AS INT)] THEN [0,31,59,90,120,151,181,212,243,273,304,334][CAST(d.t[1:4][1:2] AS INT)] + CAST(d.t[1:4][3:4] AS INT) END END AS s,
    CASE WHEN v.mode = 'interval' THEN CASE WHEN regexp_full_match(d.t[6:9], '[0-9]{4}') AND CAST(d.t[6:9][1:2] AS INT) BETWEEN 1 AND 12 AND CAST(d.t[6:9][3:4] AS INT) BETWEEN 1 AND [31,28,31,30,31,30,31,31,30,31,30,31][CAST(d.t[6:9][1:2] AS INT)] THEN [0,31,59,90,120,151,181,212,243,273,304,334][CAST(d.t[6:9][1:2] AS INT)] + CAST(d.t[6:9][3:4] AS INT) END END AS e
  FROM resolved v JOIN dates d USING (request_id) WHERE v.status = 'ok'),
fl AS (
  SELECT *, CASE WHEN month BETWEEN 1 AND 12 AND day >= 1 AND day <= [31,28,31,30,31,30,31,31,30,31,30,31][month] THEN [0,31,59,90,120,151,181,212,243,273,304,334][month] + day END AS ring
  FROM flights WHERE month IS NOT NULL AND day IS NOT NULL),
pairs AS (
  SELECT ok.request_id, fl.airline AS grp, fl.cancelled, fl.departure_delay, fl.weather_delay, fl.late_aircraft_delay,
         fl.airline_delay, fl.security_delay, fl.air_system_delay,
         CASE WHEN ok.mode = 'around'
              THEN least(((fl.ring - ok.anchor) % 365 + 365) % 365, ((ok.anchor - fl.ring) % 365 + 365) % 365) END AS days_away
  FROM ok JOIN fl
    ON (len(ok.origin_codes) = 0 OR list_contains(ok.origin_codes, fl.origin_airport))
   AND (len(ok.destination_codes) = 0 OR list_contains(ok.destination_codes, fl.destination_airport))
   AND (len(ok.airline_codes) = 0 OR list_contains(ok.airline_codes, fl.airline))
   AND (ok.mode = 'any'
        OR (ok.mode = 'around' AND fl.ring IS NOT NULL
            AND least(((fl.ring - ok.anchor) % 365 + 365) % 365, ((ok.anchor - fl.ring) % 365 + 365) % 365) <= 10)
        OR (ok.mode = 'interval' AND fl.ring IS NOT NULL
            AND ((fl.ring - ok.s) % 365 + 365) % 365 < greatest(((ok.e - ok.s) % 365 + 365) % 365, 1)))),
scored AS (
  SELECT request_id, grp,
         CASE WHEN cancelled = 1 THEN 400000
              ELSE (COALESCE(departure_delay, 0) + 50) * (100 + 30 * COALESCE(days_away, 0)) - 5000
                   + 130*COALESCE(weather_delay,0) + 30*COALESCE(late_aircraft_delay,0) + 70*COALESCE(airline_delay,0)
                   + 55*COALESCE(security_delay,0) + 95*COALESCE(air_system_delay,0) END AS s
  FROM pairs),
daily AS (
  SELECT request_id, grp, COUNT(*) AS n_flights,
         CAST(SUM(s) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * 100.0) AS mean_score,
         RANK() OVER (PARTITION BY request_id ORDER BY CAST(SUM(s) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * 100.0)) AS r
  FROM scored GROUP BY request_id, grp),
best AS (SELECT request_id, grp, n_flights, mean_score FROM daily WHERE r = 1)
SELECT v.request_id,
       CASE WHEN v.status = 'ok' AND b.request_id IS NULL THEN 'no_flights' ELSE v.status END AS status,
       b.grp AS airline, b.n_flights, b.mean_score
FROM resolved v LEFT JOIN best b ON b.request_id = v.request_id AND v.status = 'ok'
