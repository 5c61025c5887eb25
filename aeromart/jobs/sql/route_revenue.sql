-- uses: bookings_with_flights
SELECT CASE grouping(source_airport_code, destination_airport_code) WHEN 0 THEN 'route' WHEN 1 THEN 'source'
            ELSE 'all' END AS "level",
       source_airport_code, destination_airport_code, count(*) AS bookings, sum(total_fare) AS total_fare,
       sum(if(travel_class = 'Economy', total_fare, 0)) AS economy_fare,
       sum(if(travel_class = 'Business', total_fare, 0)) AS business_fare,
       sum(if(travel_class = 'First Class', total_fare, 0)) AS first_class_fare,
       sum(if(travel_class IN ('Economy', 'Business', 'First Class'), 0, total_fare)) AS other_fare
FROM bookings_with_flights
WHERE source_airport_code <> '' AND destination_airport_code <> ''
GROUP BY ROLLUP (source_airport_code, destination_airport_code)
HAVING count(*) > 0
