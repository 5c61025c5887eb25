-- uses: parsed_bookings
WITH kept AS (FROM parsed_bookings WHERE record_id = first_record_id),
failures(record_id, column_name, load_nbr, raw_value) AS (
    SELECT record_id, 'dob', load_nbr, dob FROM kept WHERE born IS NULL AND dob <> ''
    UNION ALL SELECT record_id, 'total_fare_amount', load_nbr, total_fare_amount FROM kept WHERE fare IS NULL
    UNION ALL SELECT record_id, 'reward_points', load_nbr, reward_points FROM kept WHERE points IS NULL
    UNION ALL SELECT record_id, 'luggage_weight', load_nbr, luggage_weight FROM kept WHERE weight IS NULL
)
SELECT *, if(raw_value <> '', 'invalid', 'missing') AS reason FROM failures
