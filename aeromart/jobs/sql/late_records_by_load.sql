-- uses: clean_flights, timed_operations
WITH arrivals(feed, load_nbr, received_at, happened_at) AS (
    SELECT 'flights', c.load_nbr, received_at, c.scheduled_departure
    FROM clean_flights c JOIN flight_feed USING (record_id)
    UNION ALL SELECT 'operations', load_nbr, received_at, done_at FROM timed_operations
), lags AS (
    SELECT *, floor((epoch_us(received_at) - epoch_us(happened_at)) / 60e6)::BIGINT AS lag_minutes FROM arrivals
)
SELECT feed, load_nbr, count(*) AS records, count(*) - count(lag_minutes) AS untimed,
       count(*) FILTER (lag_minutes < 0) AS early, count(*) FILTER (lag_minutes > 1440) AS late,
       max(lag_minutes) AS max_lag_minutes
FROM lags
GROUP BY ALL
