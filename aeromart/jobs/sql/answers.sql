-- uses: clean_passengers
SELECT *
FROM (SELECT record_id, travel_class, COLUMNS('^(\w+)_feedback$') AS '\1' FROM clean_passengers)
UNPIVOT INCLUDE NULLS (score FOR aspect IN (COLUMNS(* EXCLUDE (record_id, travel_class))))
