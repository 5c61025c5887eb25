-- uses: checked_records
SELECT file_name,
       f[1] AS operation_id,
       f[2] AS airport_code,
       f[3] AS operation_type,
       f[4] AS flight_id,
       f[5] AS operation_time,
       f[6] AS operator_name,
       f[7] AS operator_contact
FROM checked_records
WHERE feed = 'operations' AND reason IS NULL
