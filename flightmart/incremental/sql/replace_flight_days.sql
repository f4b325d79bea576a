-- uses: cleaned(flight_reports), cleaned(raw_flights)
SELECT fl_date, source, count(*) AS flights, sum(dep_delay)::BIGINT AS total_dep_delay
FROM (
    SELECT *, 'file' AS source FROM cleaned_raw_flights
    UNION ALL
    SELECT *, 'reports' FROM cleaned_flight_reports ANTI JOIN cleaned_raw_flights USING (fl_date)
)
GROUP BY ALL
