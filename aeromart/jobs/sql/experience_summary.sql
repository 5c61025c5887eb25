-- uses: all_pairs
WITH sliced AS (
    SELECT *,
           unnest(['flight_id', 'passenger_type_txt', 'luggage_status_txt', 'travel_class_txt', 'meal_preference_txt',
                   'payment_method_txt', 'all']) AS slice_name,
           unnest([flight_id, passenger_type, luggage_status, travel_class, meal_preference, payment_method, NULL])
               AS slice_value
    FROM all_pairs
    WHERE by_points AND kept
)
SELECT slice_name, slice_value, count(*) AS fact_rows, sum(total_fare) AS total_fare,
       avg(service_quality_feedback) AS mean_service_quality,
       avg(cleanliness_feedback) AS mean_cleanliness,
       avg(timeliness_feedback) AS mean_timeliness,
       avg(overall_experience_feedback) AS mean_overall_experience,
       avg(meal_feedback) AS mean_meal,
       avg(gate_location_feedback) AS mean_gate_location,
       avg(other_services_feedback) AS mean_other_services,
       avg(before_boarding_services_feedback) AS mean_before_boarding_services
FROM sliced
GROUP BY ALL
