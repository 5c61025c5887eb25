-- uses: delivered_bookings
SELECT feed, file_name, count(*) AS staged_rows, sum(length(array_to_string(f[:needed], '')))::BIGINT AS code_points
FROM (FROM delivered_bookings UNION ALL FROM checked_records WHERE feed <> 'passengers' AND reason IS NULL)
GROUP BY ALL
