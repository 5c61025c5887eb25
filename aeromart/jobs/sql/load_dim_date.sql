-- uses: clean_flights
WITH years AS (SELECT DISTINCT year(scheduled_departure) AS y FROM clean_flights WHERE scheduled_departure IS NOT NULL),
all_days AS (SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS d FROM years)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS "date", year(d)::INT AS "year", quarter(d)::INT AS "quarter",
       month(d)::INT AS "month", day(d)::INT AS "day", week(d)::INT AS iso_week, isodow(d)::INT AS iso_weekday,
       isodow(d) > 5 AS is_weekend
FROM all_days
