-- uses: reports
SELECT *, closing_report_id IS NULL AS overdue
FROM (
    SELECT report_id, reported_at,
        fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id, (
            SELECT c.report_id FROM reports c
            WHERE NOT c.departs AND c.fl_date = d.fl_date
                AND c.op_unique_carrier = d.op_unique_carrier
                AND c.op_carrier_fl_num = d.op_carrier_fl_num
                AND c.origin_airport_id = d.origin_airport_id
                AND c.dest_airport_id = d.dest_airport_id
                AND c.reported_at BETWEEN d.reported_at AND d.reported_at + INTERVAL 24 HOUR
            ORDER BY c.reported_at, c.report_id
            LIMIT 1
        ) AS closing_report_id
    FROM reports d
    WHERE departs AND keyed
)
