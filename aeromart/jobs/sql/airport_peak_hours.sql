-- uses: flown_departures
WITH movements(airport_code, t) AS (
    SELECT source_airport_code, scheduled_departure FROM flown_departures
    UNION ALL SELECT destination_airport_code, scheduled_arrival FROM flown_departures
), periods AS (
    SELECT *, count(*) OVER (
        PARTITION BY airport_code ORDER BY t RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTES FOLLOWING
    ) AS n
    FROM movements
    WHERE airport_code <> '' AND t IS NOT NULL
)
SELECT airport_code, date_trunc('month', t)::DATE AS month_start, first(t ORDER BY n DESC, t) AS peak_start,
       max(n) AS peak_movements, count(*) AS month_movements
FROM periods
GROUP BY ALL
