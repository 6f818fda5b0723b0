-- Typed city and state pairs and airline keywords that resolve to nothing, with request counts.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM trip_requests),
ap AS (SELECT upper(city) AS city, upper(state) AS state FROM airports),
places AS (
  SELECT request_id, upper(origin_city) AS city, upper(origin_state) AS state FROM r WHERE origin_city IS NOT NULL
  UNION ALL
  SELECT request_id, upper(destination_city), upper(destination_state) FROM r WHERE destination_city IS NOT NULL),
misses AS (
  SELECT request_id, 'place' AS kind, CASE WHEN state IS NULL THEN city ELSE city || ',' || state END AS value
  FROM places p WHERE NOT EXISTS (SELECT 1 FROM ap WHERE ap.city = p.city AND ap.state = p.state)
  UNION ALL
  SELECT request_id, 'airline', upper(airline_name) FROM r
  WHERE airline_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM airlines a WHERE contains(upper(a.airline), upper(r.airline_name))))
SELECT kind, value, COUNT(DISTINCT request_id) AS n_requests FROM misses GROUP BY kind, value
