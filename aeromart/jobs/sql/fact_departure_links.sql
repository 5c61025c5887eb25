-- uses: all_pairs, departure_slots
SELECT p.record_id AS booking_record_id, passenger_sk, p.flight_id, travel_class, booking_rank, date_order AS bucket,
       s.record_id AS departure_record_id, scheduled_departure
FROM all_pairs p
JOIN departure_slots s ON s.flight_id = p.flight_id AND date_order = ceil(booking_rank / seats)
WHERE by_points
