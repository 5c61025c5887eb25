SELECT flight_id, (received_at::DATE - days_back::INT)::TIMESTAMP AS window_start, count(*) AS responses,
       count(*) FILTER (overall_experience_feedback = 'Poor') AS poor, poor / responses AS poor_share
FROM (SELECT *, unnest(range(7)) AS days_back FROM passenger_feed)
WHERE flight_id <> '' AND overall_experience_feedback IN ('Poor', 'Average', 'Good', 'Excellent')
GROUP BY 1, 2
HAVING responses >= 5 AND poor * 5 >= responses * 2
