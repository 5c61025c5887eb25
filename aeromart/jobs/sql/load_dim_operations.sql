-- uses: clean_operations
SELECT operation_id AS operation_id_txt, flight_id AS flight_id_txt, airport_code AS airport_code_txt,
       operation_type AS operation_type_txt, operation_time, operator_contact AS operator_contact_txt,
       operator_name AS operator_name_txt, 1 AS etl_load_nbr, 'Operations_data' AS filename_txt
FROM clean_operations
