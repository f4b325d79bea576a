-- uses: cleaned(flight_reports)
SELECT * FROM cleaned_flight_reports
