-- uses: flown_departures
SELECT source_airport_code AS origin, destination_airport_code AS destination, count(*) AS departures
FROM flown_departures
WHERE source_airport_code <> '' AND destination_airport_code <> '' AND source_airport_code <> destination_airport_code
GROUP BY ALL
