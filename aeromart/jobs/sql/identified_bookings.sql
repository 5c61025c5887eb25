-- uses: clean_passengers
SELECT * FROM clean_passengers WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND dob IS NOT NULL
