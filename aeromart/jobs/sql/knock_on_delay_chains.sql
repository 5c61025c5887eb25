-- uses: upsert_flight_status
WITH RECURSIVE late AS (
    SELECT * FROM upsert_flight_status WHERE status = 'Delayed' AND scheduled_arrival > scheduled_departure
), linked AS (
    SELECT DISTINCT ON (c.record_id) c.record_id, c.flight_id, c.delay_code, p.record_id AS parent_record_id
    FROM late c
    LEFT JOIN late p
           ON p.airline = if(c.delay_code = 'D02', nullif(c.airline, ''), NULL)
          AND p.destination_airport_code = nullif(c.source_airport_code, '')
          AND c.scheduled_departure BETWEEN p.scheduled_arrival AND p.scheduled_arrival + INTERVAL 180 MINUTES
    ORDER BY p.scheduled_arrival DESC, p.record_id
), chains AS (
    SELECT record_id, flight_id, parent_record_id, record_id AS root_record_id, delay_code AS root_delay_code,
           0 AS depth
    FROM linked WHERE parent_record_id IS NULL
    UNION ALL
    SELECT l.record_id, l.flight_id, l.parent_record_id, root_record_id, root_delay_code, depth + 1
    FROM linked l JOIN chains c ON l.parent_record_id = c.record_id
)
SELECT * FROM chains
