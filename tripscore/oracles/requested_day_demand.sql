-- Ok requests (around or interval) covering each calendar day.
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
days AS (
WITH r AS (SELECT DISTINCT ON (request_id) request_id, replace(dates, ' ', '') AS t FROM trip_requests),
parsed AS (
  SELECT request_id, t,
         CASE WHEN regexp_full_match(t, '[0-9]{4}') THEN t END AS one,
         CASE WHEN regexp_full_match(t, '[0-9]{4},[0-9]{4}') THEN t[1:4] END AS a,
         CASE WHEN regexp_full_match(t, '[0-9]{4},[0-9]{4}') THEN t[6:9] END AS b
  FROM r),
ringed AS (
  SELECT request_id,
         CASE WHEN CAST(one[1:2] AS INT) BETWEEN 1 AND 12 AND CAST(one[3:4] AS INT) >= 1
                   AND CAST(one[3:4] AS INT) <= [31,28,31,30,31,30,31,31,30,31,30,31][CAST(one[1:2] AS INT)]
              THEN [0,31,59,90,120,151,181,212,243,273,304,334][CAST(one[1:2] AS INT)] + CAST(one[3:4] AS INT) END AS anchor,
         CASE WHEN CAST(a[1:2] AS INT) BETWEEN 1 AND 12 AND CAST(a[3:4] AS INT) >= 1
                   AND CAST(a[3:4] AS INT) <= [31,28,31,30,31,30,31,31,30,31,30,31][CAST(a[1:2] AS INT)]
              THEN [0,31,59,90,120,151,181,212,243,273,304,334][CAST(a[1:2] AS INT)] + CAST(a[3:4] AS INT) END AS s,
         CASE WHEN CAST(b[1:2] AS INT) BETWEEN 1 AND 12 AND CAST(b[3:4] AS INT) >= 1
                   AND CAST(b[3:4] AS INT) <= [31,28,31,30,31,30,31,31,30,31,30,31][CAST(b[1:2] AS INT)]
              THEN [0,31,59,90,120,151,181,212,243,273,304,334][CAST(b[1:2] AS INT)] + CAST(b[3:4] AS INT) END AS e
  FROM parsed),
days AS (
  SELECT request_id, ((anchor - 1 + o) % 365 + 365) % 365 + 1 AS ring, CAST(abs(o) AS INTEGER) AS distance
  FROM ringed, range(-10, 11) g(o) WHERE anchor IS NOT NULL
  UNION ALL
  SELECT request_id, ((s - 1 + o) % 365 + 365) % 365 + 1, CAST(NULL AS INTEGER)
  FROM ringed, range(0, 365) g(o)
  WHERE s IS NOT NULL AND e IS NOT NULL AND o < greatest(((e - s) % 365 + 365) % 365, 1))
SELECT request_id, CAST(month(DATE '2015-01-01' + CAST(ring - 1 AS INTEGER)) AS INTEGER) AS month,
       CAST(day(DATE '2015-01-01' + CAST(ring - 1 AS INTEGER)) AS INTEGER) AS day, distance
FROM days
)
SELECT d.month, d.day, COUNT(DISTINCT d.request_id) AS n_requests
FROM days d JOIN resolved v ON v.request_id = d.request_id AND v.status = 'ok'
GROUP BY d.month, d.day
