-- uses: bookings_by_load, cabins
WITH firsts AS (
    SELECT DISTINCT ON (first_name, last_name, dob, flight_id) *
    FROM parsed_bookings
    WHERE load_nbr > (SELECT min(load_nbr) FROM passenger_feed)
    ORDER BY load_nbr, record_id
), remaining AS (
    SELECT f.*,
           coalesce(
               old.passenger_sk,
               (SELECT count(*) FROM bookings_by_load)
                   + row_number() OVER (PARTITION BY old.passenger_sk IS NULL ORDER BY f.load_nbr, f.record_id)
           ) AS passenger_sk
    FROM firsts f
    LEFT JOIN bookings_by_load old ON old.record_id = f.record_id
    WHERE f.typable
), kept AS (
    SELECT k.passenger_sk, b.fare
    FROM remaining b
    JOIN remaining k USING (first_name, last_name, born, points)
    JOIN cabins c ON c.travel_class = b.travel_class
    JOIN (SELECT flight_id, count(*) AS slots FROM flight_feed GROUP BY ALL) r ON r.flight_id = b.flight_id
    QUALIFY seats * slots >= count(*) OVER (
        PARTITION BY b.flight_id, b.travel_class, b.born ORDER BY b.first_name, b.last_name, k.passenger_sk
    )
)
SELECT passenger_sk, record_id, load_nbr, count(kept.fare) AS fact_rows, coalesce(sum(kept.fare), 0) AS total_fare
FROM remaining
LEFT JOIN kept USING (passenger_sk)
GROUP BY passenger_sk, record_id, load_nbr
