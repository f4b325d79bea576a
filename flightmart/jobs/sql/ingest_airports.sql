-- uses: mentions(raw_flights)
SELECT DISTINCT id, city, state FROM mentions_raw_flights WHERE completed
