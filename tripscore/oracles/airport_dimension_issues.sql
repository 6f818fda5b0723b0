-- Airport rows whose text would break exact lookups.
WITH a AS (SELECT *, COUNT(*) OVER (PARTITION BY upper(iata_code)) AS same_code FROM airports)
SELECT iata_code, 'lower_case' AS issue FROM a WHERE iata_code <> upper(iata_code)
UNION SELECT iata_code, 'untrimmed' FROM a WHERE regexp_matches(city, '^\s|\s$') OR regexp_matches(state, '^\s|\s$')
UNION SELECT iata_code, 'code_clash' FROM a WHERE same_code > 1
UNION SELECT iata_code, 'no_position' FROM a WHERE latitude IS NULL OR longitude IS NULL
