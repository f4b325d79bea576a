-- The distinct valid flights among raw records.
-- uses: typed(:input)
SELECT DISTINCT
    fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
    dep_delay, taxi_out, taxi_in, arr_delay, crs_elapsed_time, actual_elapsed_time, air_time,
    distance, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
FROM typed_:input
WHERE completed AND keyed AND measured AND NOT negative
