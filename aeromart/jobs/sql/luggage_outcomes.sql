-- uses: bookings_with_flights
SELECT airline, luggage_status, count(*) AS bookings, count(*) / sum(count(*)) OVER (PARTITION BY airline) AS "share",
       median(luggage_weight) AS median_weight, avg(overall_experience_feedback) AS mean_overall
FROM bookings_with_flights
WHERE airline <> ''
GROUP BY airline, luggage_status
