-- Without the ids, which are free to differ.
-- uses: cleaned(raw_flights)
SELECT * FROM cleaned_raw_flights
