-- uses: clean_passengers
SELECT * FROM clean_passengers
