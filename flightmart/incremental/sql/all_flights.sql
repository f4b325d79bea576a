-- The stored flights and the cleaned yearly file together.
-- uses: cleaned(raw_flights)
SELECT * EXCLUDE (id) FROM stored_flights UNION ALL SELECT * FROM cleaned_raw_flights
