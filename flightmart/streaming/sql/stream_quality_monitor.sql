-- uses: typed(flight_reports)
SELECT raw.reported_at::DATE AS report_date, op_unique_carrier,
    count(*) AS deliveries,
    count(DISTINCT raw.report_id) AS reports,
    count(DISTINCT raw.report_id) FILTER (NOT keyed) AS broken_keys,
    count(DISTINCT raw.report_id) FILTER (
        origin_airport_id IS DISTINCT FROM o.id OR dest_airport_id IS DISTINCT FROM d.id
    ) AS unknown_airports,
    count(DISTINCT raw.report_id) FILTER (negative) AS negative_measures
FROM typed_flight_reports
LEFT JOIN stored_airports o ON o.id = origin_airport_id
LEFT JOIN stored_airports d ON d.id = dest_airport_id
GROUP BY 1, 2
