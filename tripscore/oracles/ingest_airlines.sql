-- The airline list with code and name upper-cased.
SELECT upper(iata_code) AS iata_code, upper(airline) AS airline FROM airlines
