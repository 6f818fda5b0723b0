-- Flight codes matching no upper-cased code of their list.
WITH c AS (
  SELECT 'origin_airport' AS field, origin_airport AS code FROM flights
  UNION ALL SELECT 'destination_airport', destination_airport FROM flights
  UNION ALL SELECT 'airline', airline FROM flights)
SELECT field, code, COUNT(*) AS n_rows FROM c
WHERE (field = 'airline' AND code NOT IN (SELECT upper(iata_code) FROM airlines))
   OR (field <> 'airline' AND code NOT IN (SELECT upper(iata_code) FROM airports))
GROUP BY field, code
