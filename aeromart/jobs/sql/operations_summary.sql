-- uses: load_dim_operations
SELECT ['airport_type', 'airport', 'type', 'all'][grouping(airport_code_txt, operation_type_txt) + 1] AS "level",
       airport_code_txt, operation_type_txt, count(*) AS operations,
       count(DISTINCT nullif(flight_id_txt, '')) AS flights, count(DISTINCT operator_contact_txt) AS contacts
FROM load_dim_operations
GROUP BY CUBE (airport_code_txt, operation_type_txt)
HAVING count(*) > 0
