-- uses: upsert_flight_status
WITH routes AS (
    SELECT airline, source_airport_code, destination_airport_code, count(*) AS departures,
           count(*) FILTER (status IN ('Delayed', 'Cancelled')) AS disrupted, disrupted / departures AS disrupted_share
    FROM upsert_flight_status
    WHERE airline <> '' AND source_airport_code <> '' AND destination_airport_code <> ''
    GROUP BY 1, 2, 3
    HAVING departures >= 20
)
SELECT airline, (row_number() OVER ranking)::INT AS route_rank, * EXCLUDE (airline)
FROM routes
WINDOW ranking AS (
    PARTITION BY airline ORDER BY disrupted_share DESC, departures DESC, source_airport_code, destination_airport_code
)
QUALIFY route_rank <= 10
