-- The last report on each flight.
-- uses: reports
SELECT * FROM reports
WHERE keyed
QUALIFY row_number() OVER (
    PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id
    ORDER BY reported_at DESC, report_id DESC
) = 1
