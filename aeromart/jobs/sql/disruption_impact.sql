-- uses: all_pairs, load_dim_flight
WITH trips AS (
    SELECT DISTINCT first_name, last_name, strftime(dob, '%Y-%m-%d') AS dob, flight_id, total_fare
    FROM all_pairs
    WHERE by_points AND kept
), tickets AS (
    SELECT DISTINCT ON (first_name, last_name, dob, flight_id) first_name, last_name, dob, flight_id,
           CASE WHEN regexp_full_match(scheduled_departure, '\d\d?-\d\d?-\d{4} \d\d?:\d\d?')
                 AND scheduled_departure NOT LIKE '%-0000 %'
                THEN try_strptime(scheduled_departure, '%d-%m-%Y %H:%M') END AS leaves
    FROM ticket_feed
    ORDER BY record_id DESC
), judged AS (
    SELECT min(airline_txt) AS airline, date_trunc('month', leaves)::DATE AS month_start, total_fare,
           CASE WHEN bool_or(status_txt = 'Cancelled') THEN 'Cancelled'
                WHEN bool_or(status_txt = 'Diverted') THEN 'Diverted'
                WHEN bool_or(status_txt = 'Delayed') THEN 'Delayed'
                ELSE 'Other' END AS outcome
    FROM trips
    JOIN tickets USING (first_name, last_name, dob, flight_id)
    JOIN load_dim_flight ON flight_id_txt = flight_id AND scheduled_departure = leaves
    GROUP BY first_name, last_name, dob, flight_id, leaves, total_fare
)
SELECT airline, month_start, outcome, count(*) AS trips, sum(total_fare) AS total_fare,
       count(*) / sum(count(*)) OVER (PARTITION BY airline, month_start) AS share
FROM judged
GROUP BY airline, month_start, outcome
