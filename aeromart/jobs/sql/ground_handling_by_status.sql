-- uses: match_operations_to_departures
WITH spans AS (
    SELECT airport_code, status, count(*) AS n, date_diff('minute', min(operation_time), max(operation_time)) AS span
    FROM match_operations_to_departures
    WHERE scheduled_departure IS NOT NULL
    GROUP BY flight_id, scheduled_departure, airport_code, status
    HAVING n >= 2
)
SELECT airport_code, status, count(*) AS departures, sum(n)::BIGINT AS operations, avg(span) AS mean_span_minutes,
       (list(span ORDER BY span)[(9 * count(*) + 9) // 10])::INT AS p90_span_minutes
FROM spans
GROUP BY 1, 2
