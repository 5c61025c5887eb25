-- uses: upsert_flight_status
SELECT * FROM upsert_flight_status WHERE status IS DISTINCT FROM 'Cancelled'
