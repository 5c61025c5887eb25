-- uses: checked_records
SELECT DISTINCT ON (f[1], f[2], f[4], f[7]) *
FROM checked_records
WHERE feed = 'passengers' AND reason IS NULL
ORDER BY file_name, record_no
