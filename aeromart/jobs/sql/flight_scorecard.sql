-- uses: load_booking_fact, load_dim_flight, load_dim_operations
WITH booked AS (
    SELECT flight_id, count(*) AS n, sum(total_fare_amount) AS fare, avg(overall_experience_feedback_nbr) AS score
    FROM load_booking_fact GROUP BY ALL
), flown AS (
    SELECT flight_id_txt AS flight_id, count(*) AS n, count(*) FILTER (status_txt = 'Delayed') AS delayed,
           count(*) FILTER (status_txt = 'Cancelled') AS cancelled
    FROM load_dim_flight GROUP BY ALL
), handled AS (
    SELECT flight_id_txt AS flight_id, count(*) AS n FROM load_dim_operations GROUP BY ALL
)
SELECT flight_id, coalesce(booked.n, 0) AS fact_rows, coalesce(fare, 0) AS total_fare, score AS mean_overall,
       coalesce(flown.n, 0) AS flight_rows, coalesce(delayed, 0) AS delayed_rows,
       coalesce(cancelled, 0) AS cancelled_rows, coalesce(handled.n, 0) AS operations
FROM booked FULL JOIN flown USING (flight_id) FULL JOIN handled USING (flight_id)
WHERE flight_id <> ''
