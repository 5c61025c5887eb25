-- uses: identified_bookings
SELECT first_name, last_name, dob, last(gender ORDER BY record_id) AS gender,
       last(passenger_type ORDER BY record_id) AS passenger_type,
       last(reward_points ORDER BY record_id) AS reward_points,
       count(*) AS bookings, min(load_nbr) AS first_load_nbr, max(load_nbr) AS last_load_nbr
FROM identified_bookings
GROUP BY ALL
