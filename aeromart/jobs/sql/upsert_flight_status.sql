-- uses: clean_flights
SELECT DISTINCT ON (flight_id, scheduled_departure) *
FROM clean_flights
WHERE flight_id <> '' AND scheduled_departure IS NOT NULL
ORDER BY record_id DESC
