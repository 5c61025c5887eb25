SELECT column_name, raw_value, count(*) AS records, min(load_nbr) AS first_load_nbr, max(load_nbr) AS last_load_nbr
FROM passenger_feed UNPIVOT (raw_value FOR column_name IN (COLUMNS('_feedback$|^travel_class$')))
WHERE raw_value <> ''
  AND if(column_name = 'travel_class',
         raw_value NOT IN ('Economy', 'First Class', 'Business'),
         raw_value NOT IN ('Poor', 'Average', 'Good', 'Excellent'))
GROUP BY ALL
