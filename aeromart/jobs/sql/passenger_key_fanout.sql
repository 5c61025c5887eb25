-- uses: identified_bookings
WITH sizes(lookup, n) AS (
    SELECT 'with_points', count(*) FROM identified_bookings GROUP BY first_name, last_name, dob, reward_points
    UNION ALL SELECT 'without_points', count(*) FROM identified_bookings GROUP BY first_name, last_name, dob
)
SELECT lookup, n AS bookings_per_key, count(*) AS key_count, sum(n)::BIGINT AS bookings, sum(n * n)::BIGINT AS pairs
FROM sizes
GROUP BY ALL
