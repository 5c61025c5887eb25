-- uses: clean_passengers, upsert_flight_status
WITH bands AS (
    SELECT flight_id, least(10 * count(*) FILTER (status = 'Delayed') // count(*), 9)::INT AS delay_band
    FROM upsert_flight_status
    GROUP BY ALL
)
SELECT delay_band, count(DISTINCT flight_id) AS flights, count(*) AS bookings,
       avg(timeliness_feedback) AS mean_timeliness, avg(overall_experience_feedback) AS mean_overall
FROM clean_passengers JOIN bands USING (flight_id)
GROUP BY ALL
