-- uses: parsed_bookings
SELECT r.record_id, r.load_nbr, r.flight_id, k.record_id AS kept_record_id, k.load_nbr AS kept_load_nbr,
       concat_ws(',',
           CASE WHEN r.gender IS DISTINCT FROM k.gender THEN 'gender' END,
           CASE WHEN r.age_group IS DISTINCT FROM k.age_group THEN 'age_group' END,
           CASE WHEN r.passenger_type IS DISTINCT FROM k.passenger_type THEN 'passenger_type' END,
           CASE WHEN r.payment_method IS DISTINCT FROM k.payment_method THEN 'payment_method' END,
           CASE WHEN r.travel_class IS DISTINCT FROM k.travel_class THEN 'travel_class' END,
           CASE WHEN r.meal_preference IS DISTINCT FROM k.meal_preference THEN 'meal_preference' END,
           CASE WHEN r.total_fare_amount IS DISTINCT FROM k.total_fare_amount THEN 'total_fare_amount' END,
           CASE WHEN r.reward_points IS DISTINCT FROM k.reward_points THEN 'reward_points' END,
           CASE WHEN r.service_quality_feedback IS DISTINCT FROM k.service_quality_feedback
                THEN 'service_quality_feedback' END,
           CASE WHEN r.cleanliness_feedback IS DISTINCT FROM k.cleanliness_feedback THEN 'cleanliness_feedback' END,
           CASE WHEN r.timeliness_feedback IS DISTINCT FROM k.timeliness_feedback THEN 'timeliness_feedback' END,
           CASE WHEN r.overall_experience_feedback IS DISTINCT FROM k.overall_experience_feedback
                THEN 'overall_experience_feedback' END,
           CASE WHEN r.luggage_status IS DISTINCT FROM k.luggage_status THEN 'luggage_status' END,
           CASE WHEN r.luggage_weight IS DISTINCT FROM k.luggage_weight THEN 'luggage_weight' END,
           CASE WHEN r.meal_feedback IS DISTINCT FROM k.meal_feedback THEN 'meal_feedback' END,
           CASE WHEN r.gate_location_feedback IS DISTINCT FROM k.gate_location_feedback
                THEN 'gate_location_feedback' END,
           CASE WHEN r.other_services_feedback IS DISTINCT FROM k.other_services_feedback
                THEN 'other_services_feedback' END,
           CASE WHEN r.before_boarding_services_feedback IS DISTINCT FROM k.before_boarding_services_feedback
                THEN 'before_boarding_services_feedback' END
       ) AS changed_fields
FROM parsed_bookings r JOIN passenger_feed k ON k.record_id = r.first_record_id AND k.record_id <> r.record_id
