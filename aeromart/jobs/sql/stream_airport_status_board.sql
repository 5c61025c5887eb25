-- uses: upsert_flight_status
SELECT source_airport_code AS airport_code, scheduled_departure::DATE AS flight_date, count(*) AS departures,
       count(*) FILTER (status = 'On Time') AS on_time, count(*) FILTER (status = 'Delayed') AS delayed,
       count(*) FILTER (status = 'Cancelled') AS cancelled, departures - on_time - delayed - cancelled AS other_status
FROM upsert_flight_status
WHERE source_airport_code <> ''
GROUP BY 1, 2
