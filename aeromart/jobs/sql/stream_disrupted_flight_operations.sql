-- uses: clean_flights, timely_operations
SELECT f.record_id, f.flight_id, f.scheduled_departure, f.status, count(*) AS operations,
       max(done_at) AS last_operation_time
FROM clean_flights f
JOIN flight_feed raw ON raw.record_id = f.record_id
JOIN timely_operations o
  ON o.flight_id = f.flight_id AND o.airport_code = f.source_airport_code
 AND f.scheduled_departure BETWEEN done_at AND done_at + INTERVAL 180 MINUTES
WHERE f.status IN ('Delayed', 'Cancelled') AND f.flight_id <> '' AND o.airport_code <> ''
  AND raw.received_at BETWEEN f.scheduled_departure AND f.scheduled_departure + INTERVAL 24 HOURS
GROUP BY ALL
