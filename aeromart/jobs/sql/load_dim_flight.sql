-- uses: stream_dim_flight
SELECT * REPLACE (1 AS etl_load_nbr) FROM stream_dim_flight
