-- The cleaned flights that leave the five busiest origins.
-- uses: cleaned(raw_flights)
SELECT * FROM cleaned_raw_flights
WHERE origin_airport_id IN (
    SELECT origin_airport_id FROM cleaned_raw_flights GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5
)
