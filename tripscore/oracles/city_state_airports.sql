-- Airports matching each request's city and state, upper-cased, untrimmed.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM trip_requests),
p AS (SELECT request_id, 'origin' AS role, upper(origin_city) AS city, upper(origin_state) AS state FROM r WHERE origin_city IS NOT NULL
      UNION ALL SELECT request_id, 'destination', upper(destination_city), upper(destination_state) FROM r WHERE destination_city IS NOT NULL)
SELECT DISTINCT p.request_id, p.role, upper(a.iata_code) AS code
FROM p JOIN airports a ON upper(a.city) = p.city AND upper(a.state) = p.state
