-- uses: clean_flights
SELECT * FROM (
    SELECT record_id,
           unnest([
               CASE WHEN scheduled_departure IS NULL THEN 'no_departure_time' END,
               CASE WHEN scheduled_arrival IS NULL THEN 'no_arrival_time' END,
               CASE WHEN travel_duration_hours IS NULL THEN 'no_duration' END,
               CASE WHEN scheduled_arrival <= scheduled_departure THEN 'arrival_not_after_departure' END,
               CASE WHEN abs(date_diff('minute', scheduled_departure, scheduled_arrival) - 60 * travel_duration_hours)
                         > 2.5 THEN 'duration_mismatch' END
           ]) AS fault,
           flight_id
    FROM clean_flights
)
WHERE fault IS NOT NULL
