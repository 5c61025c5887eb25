-- uses: clean_flights
WITH changes AS (
    SELECT c.airline, lag(c.status) OVER reports AS from_status, c.status AS to_status,
           date_diff('minute', lag(received_at) OVER reports, received_at) AS stood
    FROM clean_flights c JOIN flight_feed USING (record_id)
    WHERE c.flight_id <> '' AND c.scheduled_departure IS NOT NULL
    WINDOW reports AS (PARTITION BY c.flight_id, c.scheduled_departure ORDER BY record_id)
)
SELECT airline, from_status, to_status, count(*) AS corrections, avg(stood) AS mean_minutes, max(stood) AS max_minutes
FROM changes
WHERE stood IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY ALL
