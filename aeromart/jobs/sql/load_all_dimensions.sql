-- uses: load_dim_operations, load_dim_flight, load_dim_passenger
SELECT 'dim_operations' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM load_dim_operations WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows
FROM load_dim_operations
UNION ALL
SELECT 'dim_flight' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM load_dim_flight WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows
FROM load_dim_flight
UNION ALL
SELECT 'dim_passenger' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM load_dim_passenger WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows
FROM load_dim_passenger
