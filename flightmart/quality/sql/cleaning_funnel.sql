-- uses: typed(raw_flights)
WITH staged AS (SELECT *, completed AND keyed AND measured AS filled, (
    fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
    dep_delay, taxi_out, taxi_in, arr_delay, crs_elapsed_time, actual_elapsed_time, air_time,
    distance, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
) AS flight FROM typed_raw_flights)
SELECT op_unique_carrier,
    count(*) AS raw_rows,
    count(*) FILTER (completed) AS completed_rows,
    count(*) FILTER (filled) AS filled_rows,
    count(DISTINCT flight) FILTER (filled) AS distinct_rows,
    count(DISTINCT flight) FILTER (filled AND NOT negative) AS valid_rows,
    count(DISTINCT flight) FILTER (filled AND negative) AS rejected_rows
FROM staged
GROUP BY op_unique_carrier
