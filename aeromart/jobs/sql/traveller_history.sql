-- uses: identified_bookings
WITH starts AS (
    SELECT * FROM identified_bookings
    WINDOW w AS (PARTITION BY first_name, last_name, dob ORDER BY record_id)
    QUALIFY passenger_type IS DISTINCT FROM lag(passenger_type) OVER w
         OR reward_points IS DISTINCT FROM lag(reward_points) OVER w
)
SELECT first_name, last_name, dob, (row_number() OVER w)::INT AS version, passenger_type, reward_points,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to, lead(record_id) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY first_name, last_name, dob ORDER BY record_id)
