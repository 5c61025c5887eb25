-- uses: upsert_flight_status
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY scheduled_departure) AS n FROM upsert_flight_status
), disrupted AS (
    SELECT *, n - row_number() OVER (PARTITION BY flight_id ORDER BY n) AS run
    FROM numbered
    WHERE status IN ('Delayed', 'Cancelled')
)
SELECT flight_id, min(scheduled_departure) AS first_departure, max(scheduled_departure) AS last_departure,
       count(*) AS departures, count(*) FILTER (status = 'Cancelled') AS cancelled
FROM disrupted
GROUP BY flight_id, run
HAVING count(*) >= 3
