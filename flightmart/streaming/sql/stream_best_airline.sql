-- uses: reported_departures, best_airlines(reported_departures)
SELECT * FROM best_airlines_reported_departures
