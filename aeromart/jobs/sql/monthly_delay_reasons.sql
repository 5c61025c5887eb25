-- uses: upsert_flight_status
WITH tally AS (
    SELECT date_trunc('month', scheduled_departure)::DATE AS month_start, nullif(delay_code, '') AS delay_code,
           count(*) AS delays, count(*) FILTER (isodow(scheduled_departure) > 5) AS weekend_delays
    FROM upsert_flight_status
    WHERE status = 'Delayed'
    GROUP BY 1, 2
)
SELECT month_start, (row_number() OVER ranking)::INT AS reason_rank, delay_code,
       (SELECT description FROM delay_feed d WHERE d.delay_code = t.delay_code ORDER BY record_id DESC LIMIT 1)
           AS description,
       delays, weekend_delays,
       sum(delays) OVER ranking / sum(delays) OVER (PARTITION BY month_start) AS cumulative_share
FROM tally t
WINDOW ranking AS (PARTITION BY month_start ORDER BY delays DESC, delay_code NULLS LAST)
