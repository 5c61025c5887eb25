-- uses: load_dim_passenger, load_dim_flight, load_dim_operations, load_booking_fact
WITH cells AS (
    SELECT 'dim_passenger' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR, 'the run' AS etl_loaded_date, 1 AS present FROM load_dim_passenger
          UNION ALL BY NAME SELECT NULL AS present)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (present))))
    UNION ALL
    SELECT 'dim_flight' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR, 'the run' AS etl_loaded_date, 1 AS present FROM load_dim_flight
          UNION ALL BY NAME SELECT NULL AS present)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (present))))
    UNION ALL
    SELECT 'dim_operations' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR, 'the run' AS etl_loaded_date, 1 AS present FROM load_dim_operations
          UNION ALL BY NAME SELECT NULL AS present)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (present))))
    UNION ALL
    SELECT 'fact' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR, 'the run' AS etl_loaded_date, 1 AS present FROM load_booking_fact
          UNION ALL BY NAME SELECT NULL AS present)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (present))))
)
SELECT table_name, column_name, count(present) AS row_count, count(nullif(value, '')) AS filled,
       CASE WHEN ends_with(column_name, '_txt') OR column_name IN ('flight_id', 'operation_time')
            THEN coalesce(sum(length(value)), 0)::BIGINT END AS code_points
FROM cells
GROUP BY table_name, column_name
