-- uses: remove_repeated_operations
WITH pauses AS (
    SELECT *, date_diff('minute', lag(operation_time) OVER by_time, operation_time) AS pause
    FROM remove_repeated_operations
    WHERE operation_time IS NOT NULL AND airport_code <> '' AND operator_name <> ''
    WINDOW by_time AS (PARTITION BY airport_code, operator_name ORDER BY operation_time)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 240) OVER (PARTITION BY airport_code, operator_name ORDER BY operation_time) AS n
    FROM pauses
)
SELECT airport_code, operator_name, min(operation_time) AS shift_start, max(operation_time) AS shift_end,
       count(*) AS operations, count(DISTINCT nullif(flight_id, '')) AS flights
FROM numbered
GROUP BY airport_code, operator_name, n
