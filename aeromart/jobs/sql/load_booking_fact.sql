-- uses: rows_of_both_facts
SELECT * EXCLUDE (by_points) FROM rows_of_both_facts WHERE by_points
