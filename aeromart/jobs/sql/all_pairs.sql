-- uses: clean_passengers, cabins
WITH keyed AS (SELECT *, row_number() OVER (ORDER BY record_id) AS passenger_sk FROM clean_passengers),
reports AS (SELECT flight_id, count(*) AS slots FROM flight_feed GROUP BY ALL)
SELECT b.*, k.passenger_sk, by_points, seats, slots,
       count(*) OVER queue AS booking_rank, booking_rank <= seats * slots AS kept
FROM clean_passengers b
JOIN keyed k USING (first_name, last_name, dob)
JOIN (VALUES (true), (false)) AS lookups(by_points) ON NOT by_points OR b.reward_points = k.reward_points
LEFT JOIN cabins c ON c.travel_class = b.travel_class
LEFT JOIN reports r ON r.flight_id = b.flight_id
WINDOW queue AS (
    PARTITION BY by_points, b.flight_id, b.travel_class, b.dob ORDER BY b.first_name, b.last_name, k.passenger_sk
)
