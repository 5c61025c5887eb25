-- uses: assign_seats_by_cabin
WITH offered AS (SELECT * FROM flown_departures, cabins),
taken AS (SELECT a.*, total_fare FROM assign_seats_by_cabin a JOIN clean_passengers USING (record_id))
SELECT flight_id, scheduled_departure, travel_class, airline, seats, count(seat_nbr) AS seated,
       count(seat_nbr) / seats AS load_factor, coalesce(sum(total_fare), 0) AS total_fare
FROM offered LEFT JOIN taken USING (flight_id, scheduled_departure, travel_class)
GROUP BY flight_id, scheduled_departure, travel_class, airline, seats
