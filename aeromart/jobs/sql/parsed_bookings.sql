SELECT *,
       CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob NOT LIKE '0000%' THEN try_cast(dob AS DATE) END
            AS born,
       CASE WHEN regexp_full_match(total_fare_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(total_fare_amount AS DOUBLE)) THEN try_cast(total_fare_amount AS DOUBLE) END AS fare,
       CASE WHEN regexp_full_match(reward_points, ' *[+-]?\d+ *') THEN try_cast(reward_points AS BIGINT) END AS points,
       CASE WHEN regexp_full_match(luggage_weight, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(luggage_weight AS DOUBLE)) THEN try_cast(luggage_weight AS DOUBLE) END AS weight,
       (born IS NOT NULL OR coalesce(dob, '') = '')
            AND fare IS NOT NULL AND points IS NOT NULL AND weight IS NOT NULL AS typable,
       min(record_id) OVER (PARTITION BY first_name, last_name, dob, flight_id) AS first_record_id
FROM passenger_feed
