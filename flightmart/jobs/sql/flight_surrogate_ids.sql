-- uses: cleaned(raw_flights)
SELECT row_number() OVER (ORDER BY flight) AS id, * FROM cleaned_raw_flights AS flight
