SELECT delay_code, count(*) AS listings, count(DISTINCT [description]) AS descriptions,
       (SELECT count(*) FROM flight_feed f WHERE f.delay_code IS NOT DISTINCT FROM d.delay_code) AS flight_records,
       (SELECT count(*) - count(DISTINCT f.record_id)
        FROM flight_feed f JOIN delay_feed l ON f.delay_code IS NOT DISTINCT FROM l.delay_code
        WHERE f.delay_code IS NOT DISTINCT FROM d.delay_code) AS extra_rows
FROM delay_feed d
GROUP BY delay_code
HAVING count(*) > 1
