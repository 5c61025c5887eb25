-- uses: all_pairs
SELECT by_points, flight_id, passenger_sk,
       COLUMNS('^(passenger_type|luggage_status|travel_class|meal_preference|payment_method)$') AS '\1_txt',
       COLUMNS('^(\w+_feedback)$') AS '\1_nbr',
       total_fare AS total_fare_amount, luggage_weight, 1 AS etl_load_nbr
FROM (SELECT * RENAME (other_services_feedback AS other_service_feedback) FROM all_pairs WHERE kept)
