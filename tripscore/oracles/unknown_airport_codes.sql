-- Typed airport codes naming no airport, on sides named by codes.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM trip_requests),
f AS (SELECT request_id, 'origin' AS role, origin_codes AS field FROM r WHERE origin_city IS NULL
      UNION ALL SELECT request_id, 'destination', destination_codes FROM r WHERE destination_city IS NULL),
c AS (SELECT DISTINCT request_id, role, unnest(string_split(replace(upper(field), ' ', ''), ',')) AS code
      FROM f WHERE field IS NOT NULL AND field <> '')
SELECT request_id, role, code FROM c WHERE code NOT IN (SELECT upper(iata_code) FROM airports)
