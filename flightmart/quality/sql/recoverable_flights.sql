-- uses: typed(raw_flights)
WITH lacking AS (
    SELECT *, list_filter([
        if(dep_delay IS NULL, 'dep_delay', NULL),
        if(taxi_out IS NULL, 'taxi_out', NULL),
        if(taxi_in IS NULL, 'taxi_in', NULL),
        if(arr_delay IS NULL, 'arr_delay', NULL),
        if(crs_elapsed_time IS NULL, 'crs_elapsed_time', NULL),
        if(actual_elapsed_time IS NULL, 'actual_elapsed_time', NULL),
        if(air_time IS NULL, 'air_time', NULL)
    ], lambda name: name IS NOT NULL) AS missing, actual_elapsed_time::BIGINT AS took
    FROM typed_raw_flights
    WHERE completed
),
repaired AS (
    SELECT DISTINCT
        fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
        TRY_CAST(coalesce(dep_delay, arr_delay - took + crs_elapsed_time) AS INT) AS dep_delay,
        TRY_CAST(coalesce(taxi_out, took - air_time - taxi_in) AS INT) AS taxi_out,
        TRY_CAST(coalesce(taxi_in, took - air_time - taxi_out) AS INT) AS taxi_in,
        TRY_CAST(coalesce(arr_delay, dep_delay + took - crs_elapsed_time) AS INT) AS arr_delay,
        TRY_CAST(coalesce(crs_elapsed_time, took + dep_delay - arr_delay) AS INT)
            AS crs_elapsed_time,
        TRY_CAST(coalesce(took, air_time::BIGINT + taxi_out + taxi_in) AS INT)
            AS actual_elapsed_time,
        TRY_CAST(coalesce(air_time, took - taxi_out - taxi_in) AS INT) AS air_time,
        distance, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
        missing[1] AS derived_column
    FROM lacking
    WHERE len(missing) = 1
)
SELECT * FROM repaired
WHERE COLUMNS(*) IS NOT NULL
    AND COLUMNS('^taxi|_time|distance|(carrier|weather|nas|security|aircraft)_delay') >= 0
