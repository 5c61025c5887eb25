SELECT *,
       CASE WHEN regexp_full_match(operation_time, '\d\d?-\d\d?-\d{4} \d\d?:\d\d?')
             AND operation_time NOT LIKE '%-0000 %'
            THEN try_strptime(operation_time, '%d-%m-%Y %H:%M') END AS done_at
FROM operation_feed
