SELECT record_id, load_nbr, flight_id, airline, source_airport_code, destination_airport_code, status, delay_code,
       CASE WHEN regexp_full_match(scheduled_departure, '\d\d?-\d\d?-\d{4} \d\d?:\d\d?')
             AND scheduled_departure NOT LIKE '%-0000 %'
            THEN try_strptime(scheduled_departure, '%d-%m-%Y %H:%M') END AS scheduled_departure,
       CASE WHEN regexp_full_match(scheduled_arrival, '\d\d?-\d\d?-\d{4} \d\d?:\d\d?')
             AND scheduled_arrival NOT LIKE '%-0000 %'
            THEN try_strptime(scheduled_arrival, '%d-%m-%Y %H:%M') END AS scheduled_arrival,
       CASE WHEN regexp_full_match(travel_duration_hours, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(travel_duration_hours AS DOUBLE)) THEN try_cast(travel_duration_hours AS DOUBLE) END
            AS travel_duration_hours
FROM flight_feed
