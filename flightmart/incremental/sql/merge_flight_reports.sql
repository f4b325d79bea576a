-- Without the ids, which are free to differ for inserted flights.
-- uses: latest_reports
WITH acting AS (
    SELECT * FROM latest_reports
    WHERE cancelled_flag = 1 OR diverted_flag = 1 OR (completed AND measured AND NOT negative)
),
lowest_ids AS (
    SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
        min(id) AS id
    FROM stored_flights
    GROUP BY ALL
)
SELECT * RENAME (id AS previous_id)
FROM stored_flights
ANTI JOIN acting
    USING (fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id)
UNION ALL
SELECT id, fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
    dep_delay, taxi_out, taxi_in, arr_delay, crs_elapsed_time, actual_elapsed_time, air_time,
    distance, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
FROM acting
LEFT JOIN lowest_ids
    USING (fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id)
WHERE completed
