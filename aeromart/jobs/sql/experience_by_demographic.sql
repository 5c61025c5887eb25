-- uses: load_booking_fact, load_dim_passenger
SELECT gender_txt, (year(dob) // 10 * 10)::INT AS birth_decade, count(*) AS fact_rows,
       count(DISTINCT (first_name_txt, last_name_txt, dob)) AS travellers,
       avg(overall_experience_feedback_nbr) AS mean_overall, avg(total_fare_amount) AS mean_fare,
       avg(reward_points) AS mean_reward_points
FROM load_booking_fact JOIN load_dim_passenger USING (passenger_sk)
GROUP BY ALL
