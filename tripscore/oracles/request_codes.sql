-- One row per distinct normalised code of each typed code list.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM trip_requests),
f AS (SELECT request_id, 'origin' AS role, origin_codes AS field FROM r
      UNION ALL SELECT request_id, 'destination', destination_codes FROM r
      UNION ALL SELECT request_id, 'airline', airline_codes FROM r)
SELECT DISTINCT request_id, role, unnest(string_split(replace(upper(field), ' ', ''), ',')) AS code
FROM f WHERE field IS NOT NULL AND field <> ''
