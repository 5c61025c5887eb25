-- uses: load_dim_flight
SELECT airline_txt, source_airport_code_txt, destination_airport_code_txt, status_txt, description_txt,
       count(*) AS flight_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY airline_txt, source_airport_code_txt, destination_airport_code_txt)
           AS route_share,
       count(*) / sum(count(*)) OVER (PARTITION BY airline_txt) AS airline_share
FROM load_dim_flight
GROUP BY 1, 2, 3, 4, 5
