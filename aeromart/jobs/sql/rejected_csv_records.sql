-- uses: checked_records
SELECT feed, file_name, record_no, reason, len(f)::INT AS field_count, record_text
FROM checked_records
WHERE reason IS NOT NULL
