-- uses: bookings_with_flights
WITH totals AS (
    SELECT airline, first_name, last_name, dob, count(*) AS bookings, round(sum(total_fare), 2) AS total_fare,
           arg_max(overall_experience_feedback, record_id) AS latest_overall
    FROM bookings_with_flights
    WHERE airline <> '' AND first_name IS NOT NULL AND last_name IS NOT NULL AND dob IS NOT NULL
    GROUP BY ALL
)
SELECT airline,
       (row_number() OVER (PARTITION BY airline ORDER BY total_fare DESC, first_name, last_name, dob))::INT
           AS spend_rank,
       * EXCLUDE (airline)
FROM totals
QUALIFY spend_rank <= 100
