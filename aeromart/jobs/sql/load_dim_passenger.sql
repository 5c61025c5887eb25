-- uses: clean_passengers
SELECT row_number() OVER (ORDER BY record_id) AS passenger_sk, first_name AS first_name_txt,
       last_name AS last_name_txt, gender AS gender_txt, dob, reward_points, 1 AS etl_load_nbr,
       'Passengers_data' AS filename_txt
FROM clean_passengers
