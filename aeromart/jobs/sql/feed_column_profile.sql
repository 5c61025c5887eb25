WITH cells AS (
    SELECT 'passenger_feed' AS table_name, record_id, column_name, value
    FROM (FROM passenger_feed UNION ALL BY NAME SELECT NULL::BIGINT AS record_id)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, load_nbr, received_at))))
    UNION ALL
    SELECT 'flight_feed' AS table_name, record_id, column_name, value
    FROM (FROM flight_feed UNION ALL BY NAME SELECT NULL::BIGINT AS record_id)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, load_nbr, received_at))))
    UNION ALL
    SELECT 'operation_feed' AS table_name, record_id, column_name, value
    FROM (FROM operation_feed UNION ALL BY NAME SELECT NULL::BIGINT AS record_id)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, load_nbr, received_at))))
    UNION ALL
    SELECT 'delay_feed' AS table_name, record_id, column_name, value
    FROM (FROM delay_feed UNION ALL BY NAME SELECT NULL::BIGINT AS record_id)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, load_nbr, received_at))))
)
SELECT table_name, column_name, count(record_id) AS row_count, count(record_id) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length,
       count(*) FILTER (length(value) > if(column_name IN ('operation_id', 'description'), 250, 100)) AS over_limit
FROM cells
GROUP BY table_name, column_name
