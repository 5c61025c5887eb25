-- uses: identified_bookings
WITH firsts AS (SELECT DISTINCT ON (first_name, last_name, dob) * FROM identified_bookings ORDER BY record_id)
SELECT f.load_nbr AS first_load_nbr, f.overall_experience_feedback AS first_score,
       count(DISTINCT f.record_id) AS travellers,
       count(DISTINCT f.record_id) FILTER (l.record_id IS NOT NULL) AS returned,
       returned / travellers AS return_rate, coalesce(sum(l.total_fare), 0) AS later_fare
FROM firsts f
LEFT JOIN identified_bookings l
       ON l.first_name = f.first_name AND l.last_name = f.last_name AND l.dob = f.dob AND l.load_nbr > f.load_nbr
GROUP BY 1, 2
