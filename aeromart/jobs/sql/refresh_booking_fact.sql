-- uses: bookings_by_load, cabins
WITH states AS (
    SELECT 'delete' AS change, max(load_nbr)::BIGINT AS below FROM passenger_feed
    UNION ALL SELECT 'insert', 1::BIGINT << 40
), reports AS (
    SELECT change, flight_id, count(*) AS slots FROM states JOIN flight_feed ON load_nbr < below GROUP BY ALL
), kept AS (
    SELECT s.change, b.record_id, k.passenger_sk, b.flight_id, b.travel_class, b.fare
    FROM bookings_by_load b
    JOIN bookings_by_load k USING (first_name, last_name, born, points)
    JOIN states s ON b.load_nbr < below AND k.load_nbr < below
    JOIN cabins c ON c.travel_class = b.travel_class
    JOIN reports r ON r.change = s.change AND r.flight_id = b.flight_id
    QUALIFY seats * slots >= count(*) OVER (
        PARTITION BY s.change, b.flight_id, b.travel_class, b.born ORDER BY b.first_name, b.last_name, k.passenger_sk
    )
)
SELECT record_id AS booking_record_id, passenger_sk, min(change) AS change, flight_id, travel_class, fare AS total_fare
FROM kept
GROUP BY ALL
HAVING count(*) = 1
