WITH delivered AS (
    SELECT 'passengers' AS feed, 22 AS needed, 0 AS wide_field, * FROM passenger_csv
    UNION ALL SELECT 'flights', 9, 0, * FROM flight_csv
    UNION ALL SELECT 'operations', 7, 1, * FROM operation_csv
    UNION ALL SELECT 'delays', 2, 2, * FROM delay_csv
), cut AS (
    SELECT *, regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS pieces
    FROM delivered
    WHERE record_no <> 0 AND record_text <> ''
), split AS (
    SELECT *,
           CASE WHEN array_to_string(pieces, ',') = record_text
                THEN [if(starts_with(p, '"'), replace(p[2:-2], '""', '"'), p) FOR p IN pieces] END AS f
    FROM cut
)
SELECT feed, file_name, record_no, record_text, f, needed,
       CASE WHEN f IS NULL THEN 'broken_quoting'
            WHEN len(f) < needed THEN 'too_few_fields'
            WHEN len(f) > needed AND feed = 'passengers' THEN 'too_many_fields'
            WHEN list_bool_or([length(f[i]) > if(i = wide_field, 250, 100) FOR i IN range(1, needed + 1)])
            THEN 'too_long' END AS reason
FROM split
