-- uses: remove_repeated_operations, upsert_flight_status
SELECT DISTINCT ON (o.record_id) o.record_id, o.flight_id, airport_code, operation_time, scheduled_departure, status,
       date_diff('minute', operation_time, scheduled_departure)::INT AS lead_minutes
FROM remove_repeated_operations o
LEFT JOIN upsert_flight_status d
       ON d.flight_id = o.flight_id AND nullif(source_airport_code, '') = airport_code
      AND scheduled_departure BETWEEN operation_time AND operation_time + INTERVAL 360 MINUTES
ORDER BY scheduled_departure
