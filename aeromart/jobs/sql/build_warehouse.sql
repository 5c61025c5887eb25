-- uses: delivered_bookings, ingest_flights, ingest_operations, ingest_delays, cabins
WITH staged AS (
    SELECT file_name, record_no, f[1] AS first_name, f[2] AS last_name, f[4] AS dob, f[7] AS flight_id,
           f[9] AS travel_class, f[11] AS amount, f[12] AS reward_points, f[18] AS luggage
    FROM delivered_bookings
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob NOT LIKE '0000%' THEN try_cast(dob AS DATE) END
                AS born,
           CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE) END AS fare,
           CASE WHEN regexp_full_match(reward_points, ' *[+-]?\d+ *') THEN try_cast(reward_points AS BIGINT) END
                AS points,
           CASE WHEN regexp_full_match(luggage, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(luggage AS DOUBLE)) THEN try_cast(luggage AS DOUBLE) END AS weight
    FROM staged
), typed AS (
    SELECT *, row_number() OVER (ORDER BY file_name, record_no) AS sk
    FROM parsed
    WHERE (born IS NOT NULL OR dob = '') AND fare IS NOT NULL AND points IS NOT NULL AND weight IS NOT NULL
), kept AS (
    SELECT by_points, b.fare, k.sk
    FROM typed b
    JOIN typed k USING (first_name, last_name, born)
    JOIN (VALUES (true), (false)) AS lookups(by_points) ON NOT by_points OR b.points = k.points
    JOIN cabins c ON c.travel_class = b.travel_class
    JOIN (SELECT flight_id, count(*) AS slots FROM ingest_flights GROUP BY ALL) r ON r.flight_id = b.flight_id
    QUALIFY seats * slots >= count(*) OVER (
        PARTITION BY by_points, b.flight_id, b.travel_class, b.born ORDER BY b.first_name, b.last_name, k.sk
    )
), years AS (
    SELECT DISTINCT year(
           CASE WHEN regexp_full_match(scheduled_departure, '\d\d?-\d\d?-\d{4} \d\d?:\d\d?')
                 AND scheduled_departure NOT LIKE '%-0000 %'
                THEN try_strptime(scheduled_departure, '%d-%m-%Y %H:%M') END) AS y
    FROM ingest_flights
), totals(table_name, row_count, total_fare, key_sum) AS (
    SELECT 'passengers_typed', count(*), sum(fare), NULL FROM typed
    UNION ALL SELECT 'passengers_staged', count(*), NULL, NULL FROM staged
    UNION ALL SELECT unnest(['flights_staged', 'flights_typed']), count(*), NULL, NULL FROM ingest_flights
    UNION ALL SELECT unnest(['operations_staged', 'operations_typed', 'dim_operations']), count(*), NULL, NULL
              FROM ingest_operations
    UNION ALL SELECT unnest(['delays_staged', 'delays_typed']), count(*), NULL, NULL FROM ingest_delays
    UNION ALL SELECT 'dim_passenger', count(*), NULL, sum(sk) FROM typed
    UNION ALL SELECT 'dim_flight', count(*), NULL, NULL FROM ingest_flights LEFT JOIN ingest_delays USING (delay_code)
    UNION ALL SELECT 'dim_date', coalesce(sum(dayofyear(make_date(y, 12, 31))), 0), NULL, NULL FROM years
    UNION ALL SELECT 'fact', count(*), sum(fare), sum(sk) FROM kept WHERE by_points
    UNION ALL SELECT 'fact_without_points', count(*), sum(fare), sum(sk) FROM kept WHERE NOT by_points
)
SELECT table_name, row_count::BIGINT AS row_count, total_fare, key_sum::DECIMAL(38, 0) AS key_sum FROM totals
