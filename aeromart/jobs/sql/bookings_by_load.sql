-- uses: parsed_bookings
SELECT *, row_number() OVER (ORDER BY load_nbr, record_id) AS passenger_sk
FROM (SELECT DISTINCT ON (first_name, last_name, dob, flight_id) * FROM parsed_bookings ORDER BY load_nbr, record_id)
WHERE typable
