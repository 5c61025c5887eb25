SELECT record_id, load_nbr, operation_id, airport_code, operation_type, flight_id, operation_time, operator_name,
       '+' || nullif(regexp_replace(split_part(operator_contact, 'x', 1), '\P{Nd}', '', 'g'), '') AS operator_contact
FROM operation_feed
