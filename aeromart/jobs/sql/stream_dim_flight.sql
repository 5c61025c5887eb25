-- uses: clean_flights
SELECT nullif(f.flight_id, '') AS flight_id_txt,
       nullif(f.airline, '') AS airline_txt,
       nullif(f.source_airport_code, '') AS source_airport_code_txt,
       nullif(f.destination_airport_code, '') AS destination_airport_code_txt,
       nullif(f.status, '') AS status_txt,
       nullif(f.delay_code, '') AS delay_code_txt,
       nullif(d.description, '') AS description_txt,
       scheduled_departure, scheduled_arrival, travel_duration_hours AS travel_duration_hours_dc,
       scheduled_departure::DATE AS "date", f.load_nbr AS etl_load_nbr,
       'flight_data, delay_reasons_data' AS filename_txt
FROM clean_flights f
LEFT JOIN delay_feed d ON f.delay_code IS NOT DISTINCT FROM d.delay_code
