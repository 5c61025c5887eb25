-- uses: all_pairs
WITH pairs AS (FROM all_pairs WHERE by_points)
SELECT 'typed' AS stage, count(*) AS row_count, count(*) AS bookings, sum(total_fare) AS total_fare
FROM clean_passengers
UNION ALL SELECT 'raw', count(*), count(*), NULL FROM passenger_feed
UNION ALL SELECT 'first_per_key', count(*), count(*), NULL FROM parsed_bookings WHERE record_id = first_record_id
UNION ALL SELECT 'paired', count(*), count(DISTINCT record_id), sum(total_fare) FROM pairs
UNION ALL SELECT 'known_class', count(*), count(DISTINCT record_id), sum(total_fare) FROM pairs WHERE seats > 0
UNION ALL SELECT 'has_departure', count(*), count(DISTINCT record_id), sum(total_fare) FROM pairs
          WHERE seats > 0 AND slots > 0
UNION ALL SELECT 'fact', count(*), count(DISTINCT record_id), sum(total_fare) FROM pairs WHERE kept
