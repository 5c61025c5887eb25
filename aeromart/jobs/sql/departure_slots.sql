-- uses: clean_flights
SELECT record_id, flight_id, scheduled_departure, scheduled_departure::DATE AS flight_date,
       count(*) OVER timetable AS date_order
FROM clean_flights
WINDOW timetable AS (PARTITION BY flight_id ORDER BY scheduled_departure NULLS LAST, record_id)
