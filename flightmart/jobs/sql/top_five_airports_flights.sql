-- uses: at_hubs(stored_flights)
SELECT * FROM at_hubs_stored_flights
