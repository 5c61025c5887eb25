-- uses: checked_records
SELECT file_name,
       f[1] AS delay_code,
       f[2] AS description
FROM checked_records
WHERE feed = 'delays' AND reason IS NULL
