-- uses: loadable_records, typed(loadable_records)
WITH credited AS (
    SELECT min(raw.file_name) AS first_file
    FROM typed_loadable_records
    WHERE completed AND keyed AND measured AND NOT negative
    GROUP BY fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
        dep_delay, taxi_out, taxi_in, arr_delay, crs_elapsed_time, actual_elapsed_time, air_time,
        distance, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
)
SELECT file_name, if(loadable, 'loaded', 'refused') AS status, count(first_file) AS flights_added
FROM csv_source_check
LEFT JOIN credited ON first_file = file_name
GROUP BY ALL
