-- uses: bookings_with_flights
WITH means AS (
    SELECT load_nbr, airline, count(*) AS responses, sum(overall_experience_feedback) / count(*) AS mean_overall,
           avg((overall_experience_feedback = 1)::INT) AS poor_share
    FROM bookings_with_flights
    WHERE airline <> '' AND overall_experience_feedback IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) + 1 FROM means o WHERE o.load_nbr = m.load_nbr AND o.mean_overall > m.mean_overall)::INT
           AS load_rank,
       lag(mean_overall) OVER (PARTITION BY airline ORDER BY load_nbr) AS previous_mean
FROM means m
