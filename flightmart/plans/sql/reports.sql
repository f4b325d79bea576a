-- Each report once, with its values converted.
-- uses: typed(flight_reports)
SELECT DISTINCT *, raw.report_id AS report_id, raw.reported_at AS reported_at,
    completed AND raw.arr_delay IS NULL AS departs
FROM typed_flight_reports
