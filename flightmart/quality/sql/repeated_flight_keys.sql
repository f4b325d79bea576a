-- uses: typed(raw_flights)
SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
    count(*) AS row_count, count(DISTINCT raw) AS raw_versions, count(DISTINCT (
    dep_delay, taxi_out, taxi_in, arr_delay, crs_elapsed_time, actual_elapsed_time, air_time,
    distance, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
    )) AS typed_versions
FROM typed_raw_flights
WHERE keyed
GROUP BY ALL
HAVING count(*) > 1
