-- Each report once, as it was sent.
SELECT DISTINCT * FROM flight_reports
