-- uses: csv_fields
SELECT
    file_name,
    line_no,
    nullif(fields[list_position(header, 'year')], '') AS "year",
    nullif(fields[list_position(header, 'month')], '') AS "month",
    nullif(fields[list_position(header, 'day_of_month')], '') AS day_of_month,
    nullif(fields[list_position(header, 'day_of_week')], '') AS day_of_week,
    nullif(fields[list_position(header, 'fl_date')], '') AS fl_date,
    nullif(fields[list_position(header, 'op_unique_carrier')], '') AS op_unique_carrier,
    nullif(fields[list_position(header, 'op_carrier_fl_num')], '') AS op_carrier_fl_num,
    nullif(fields[list_position(header, 'origin')], '') AS origin,
    nullif(fields[list_position(header, 'origin_city_name')], '') AS origin_city_name,
    nullif(fields[list_position(header, 'origin_state_nm')], '') AS origin_state_nm,
    nullif(fields[list_position(header, 'dest')], '') AS dest,
    nullif(fields[list_position(header, 'dest_city_name')], '') AS dest_city_name,
    nullif(fields[list_position(header, 'dest_state_nm')], '') AS dest_state_nm,
    nullif(fields[list_position(header, 'crs_dep_time')], '') AS crs_dep_time,
    nullif(fields[list_position(header, 'dep_time')], '') AS dep_time,
    nullif(fields[list_position(header, 'dep_delay')], '') AS dep_delay,
    nullif(fields[list_position(header, 'taxi_out')], '') AS taxi_out,
    nullif(fields[list_position(header, 'wheels_off')], '') AS wheels_off,
    nullif(fields[list_position(header, 'wheels_on')], '') AS wheels_on,
    nullif(fields[list_position(header, 'taxi_in')], '') AS taxi_in,
    nullif(fields[list_position(header, 'crs_arr_time')], '') AS crs_arr_time,
    nullif(fields[list_position(header, 'arr_time')], '') AS arr_time,
    nullif(fields[list_position(header, 'arr_delay')], '') AS arr_delay,
    nullif(fields[list_position(header, 'cancelled')], '') AS cancelled,
    nullif(fields[list_position(header, 'cancellation_code')], '') AS cancellation_code,
    nullif(fields[list_position(header, 'diverted')], '') AS diverted,
    nullif(fields[list_position(header, 'crs_elapsed_time')], '') AS crs_elapsed_time,
    nullif(fields[list_position(header, 'actual_elapsed_time')], '') AS actual_elapsed_time,
    nullif(fields[list_position(header, 'air_time')], '') AS air_time,
    nullif(fields[list_position(header, 'distance')], '') AS distance,
    nullif(fields[list_position(header, 'carrier_delay')], '') AS carrier_delay,
    nullif(fields[list_position(header, 'weather_delay')], '') AS weather_delay,
    nullif(fields[list_position(header, 'nas_delay')], '') AS nas_delay,
    nullif(fields[list_position(header, 'security_delay')], '') AS security_delay,
    nullif(fields[list_position(header, 'late_aircraft_delay')], '') AS late_aircraft_delay
FROM csv_fields
WHERE is_record
