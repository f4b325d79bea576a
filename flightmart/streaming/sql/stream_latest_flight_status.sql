-- uses: latest_reports
SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
    report_id, reported_at,
    CASE
        WHEN cancelled_flag = 1 THEN 'cancelled'
        WHEN diverted_flag = 1 THEN 'diverted'
        WHEN NOT completed THEN 'unknown'
        WHEN arr_delay IS NOT NULL THEN 'arrived'
        ELSE 'departed'
    END AS status,
    dep_delay, arr_delay
FROM latest_reports
