-- uses: clean_passengers
SELECT b.*, airline, source_airport_code, destination_airport_code
FROM clean_passengers b
JOIN (SELECT DISTINCT ON (flight_id) * FROM flight_feed ORDER BY record_id DESC) USING (flight_id)
WHERE flight_id <> ''
