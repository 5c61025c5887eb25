-- uses: checked_records
SELECT file_name,
       f[1] AS flight_id,
       f[2] AS airline,
       f[3] AS source_airport_code,
       f[4] AS destination_airport_code,
       f[5] AS status,
       f[6] AS delay_code,
       f[7] AS scheduled_departure,
       f[8] AS scheduled_arrival,
       f[9] AS travel_duration_hours
FROM checked_records
WHERE feed = 'flights' AND reason IS NULL
