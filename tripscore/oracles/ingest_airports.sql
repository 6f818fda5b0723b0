-- The airport list with every text column upper-cased, nothing trimmed.
SELECT upper(iata_code) AS iata_code, upper(airport) AS airport, upper(city) AS city, upper(state) AS state,
       upper(country) AS country, latitude, longitude
FROM airports
