-- Typed airline codes naming no airline, for requests without a keyword.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM trip_requests),
c AS (SELECT DISTINCT request_id, unnest(string_split(replace(upper(airline_codes), ' ', ''), ',')) AS code
      FROM r WHERE airline_name IS NULL AND airline_codes IS NOT NULL AND airline_codes <> '')
SELECT request_id, code FROM c WHERE code NOT IN (SELECT upper(iata_code) FROM airlines)
