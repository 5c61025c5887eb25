-- uses: bookings_by_load
SELECT passenger_sk, first_name AS first_name_txt, last_name AS last_name_txt, gender AS gender_txt, born AS dob,
       points AS reward_points, load_nbr AS etl_load_nbr, 'Passengers_data' AS filename_txt
FROM bookings_by_load
