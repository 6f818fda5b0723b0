-- Airlines whose upper-cased name contains the request's upper-cased keyword literally.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM trip_requests)
SELECT DISTINCT r.request_id, upper(a.iata_code) AS code
FROM r JOIN airlines a ON contains(upper(a.airline), upper(r.airline_name))
WHERE r.airline_name IS NOT NULL
