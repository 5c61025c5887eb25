-- uses: assign_seats_by_cabin
SELECT s.flight_id, scheduled_departure, s.travel_class, nullif(meal_preference, '') AS meal_preference,
       count(*) AS meals
FROM assign_seats_by_cabin s JOIN clean_passengers USING (record_id)
WHERE seat_nbr IS NOT NULL
GROUP BY ALL
