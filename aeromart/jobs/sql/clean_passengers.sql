-- uses: parsed_bookings
SELECT record_id, load_nbr, received_at,
       first_name,
       last_name,
       gender,
       born AS dob,
       age_group,
       passenger_type,
       flight_id,
       payment_method,
       travel_class,
       meal_preference,
       fare AS total_fare,
       points AS reward_points,
       list_position(labels, service_quality_feedback) AS service_quality_feedback,
       list_position(labels, cleanliness_feedback) AS cleanliness_feedback,
       list_position(labels, timeliness_feedback) AS timeliness_feedback,
       list_position(labels, overall_experience_feedback) AS overall_experience_feedback,
       luggage_status,
       weight AS luggage_weight,
       list_position(labels, meal_feedback) AS meal_feedback,
       list_position(labels, gate_location_feedback) AS gate_location_feedback,
       list_position(labels, other_services_feedback) AS other_services_feedback,
       list_position(labels, before_boarding_services_feedback) AS before_boarding_services_feedback
FROM (SELECT *, ['Poor', 'Average', 'Good', 'Excellent'] AS labels FROM parsed_bookings)
WHERE record_id = first_record_id AND typable
