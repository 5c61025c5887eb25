-- uses: delivered_bookings
SELECT file_name,
       f[1] AS first_name,
       f[2] AS last_name,
       f[3] AS gender,
       f[4] AS dob,
       f[5] AS age_group,
       f[6] AS passenger_type,
       f[7] AS flight_id,
       f[8] AS payment_method,
       f[9] AS travel_class,
       f[10] AS meal_preference,
       f[11] AS total_fare_amount,
       f[12] AS reward_points,
       f[13] AS service_quality_feedback,
       f[14] AS cleanliness_feedback,
       f[15] AS timeliness_feedback,
       f[16] AS overall_experience_feedback,
       f[17] AS luggage_status,
       f[18] AS luggage_weight,
       f[19] AS meal_feedback,
       f[20] AS gate_location_feedback,
       f[21] AS other_services_feedback,
       f[22] AS before_boarding_services_feedback
FROM delivered_bookings
ANTI JOIN passenger_feed p ON p.first_name = f[1] AND p.last_name = f[2] AND p.dob = f[4] AND p.flight_id = f[7]
