WITH missing(check_name, missing_value, record_id) AS (
    SELECT 'booking_flight', flight_id, record_id FROM passenger_feed ANTI JOIN flight_feed USING (flight_id)
    UNION ALL
    SELECT 'operation_flight', flight_id, record_id FROM operation_feed ANTI JOIN flight_feed USING (flight_id)
    UNION ALL
    SELECT 'operation_airport', airport_code, record_id FROM operation_feed
    ANTI JOIN flight_feed s ON airport_code = s.source_airport_code
    ANTI JOIN flight_feed d ON airport_code = d.destination_airport_code
    UNION ALL
    SELECT 'flight_delay_code', delay_code, record_id FROM flight_feed ANTI JOIN delay_feed USING (delay_code)
)
SELECT check_name, missing_value, count(*) AS records, min(record_id) AS first_record_id
FROM missing
WHERE missing_value <> ''
GROUP BY ALL
