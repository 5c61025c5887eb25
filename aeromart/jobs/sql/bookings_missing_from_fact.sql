-- uses: all_pairs
SELECT record_id, flight_id, travel_class, total_fare,
       CASE WHEN first_name IS NULL OR last_name IS NULL OR dob IS NULL THEN 'null_key'
            WHEN NOT EXISTS (FROM cabins c WHERE c.travel_class = b.travel_class) THEN 'unknown_class'
            WHEN NOT EXISTS (FROM flight_feed f WHERE f.flight_id = b.flight_id) THEN 'no_departure'
            ELSE 'over_capacity' END AS reason
FROM clean_passengers b
WHERE record_id NOT IN (SELECT record_id FROM all_pairs WHERE by_points AND kept)
