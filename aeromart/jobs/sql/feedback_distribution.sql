-- uses: answers
SELECT travel_class, aspect, score, count(*) AS bookings,
       nullif(count(score), 0) / sum(count(score)) OVER (PARTITION BY travel_class, aspect) AS "share"
FROM answers
GROUP BY travel_class, aspect, score
