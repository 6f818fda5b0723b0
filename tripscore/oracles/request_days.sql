-- Days covered by each distinct request in mode around (21 days, with distance) or interval
-- (start up to but not including end, wrapping; equal ends give one day), on the 365-day ring.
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
