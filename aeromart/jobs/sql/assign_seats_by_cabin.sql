-- uses: clean_passengers, flown_departures, cabins
WITH queue AS (
    SELECT *, row_number() OVER (PARTITION BY flight_id, travel_class ORDER BY record_id) - 1 AS ahead
    FROM clean_passengers JOIN cabins USING (travel_class)
), timetables AS (
    SELECT flight_id, list(scheduled_departure ORDER BY scheduled_departure) AS times FROM flown_departures GROUP BY ALL
)
SELECT record_id, flight_id, travel_class, times[ahead // seats + 1] AS scheduled_departure,
       CASE WHEN ahead < seats * len(times) THEN (ahead % seats + 1)::INT END AS seat_nbr
FROM queue LEFT JOIN timetables USING (flight_id)
