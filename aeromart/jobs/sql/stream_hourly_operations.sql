-- uses: timely_operations
SELECT airport_code, date_trunc('hour', done_at) AS hour_start, count(*) AS records,
       count(DISTINCT nullif(operation_id, '')) + count(*) FILTER (coalesce(operation_id, '') = '') AS operations
FROM timely_operations
GROUP BY 1, 2
