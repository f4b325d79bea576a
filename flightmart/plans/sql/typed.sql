-- Raw records with every value converted, null if unreadable. The text is kept in "raw".
WITH numbers AS (
    SELECT
        r AS raw,
        TRY_CAST(regexp_extract(
            COLUMNS('fl_num|_delay|^taxi|elapsed|air_time|distance|crs_dep|cancelled|diverted'),
            '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$'
        ) AS DOUBLE)
    FROM :input AS r
),
whole AS (
    SELECT
        raw,
        cancelled AS cancelled_flag,
        diverted AS diverted_flag,
        TRY_CAST(trunc(COLUMNS(* EXCLUDE (raw))) AS INTEGER),
        CASE WHEN regexp_full_match(raw.fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND raw.fl_date NOT LIKE '0000%' THEN TRY_CAST(raw.fl_date AS DATE) END AS fl_date
    FROM numbers
)
SELECT
    * REPLACE (op_carrier_fl_num::VARCHAR AS op_carrier_fl_num),
    raw.op_unique_carrier AS op_unique_carrier,
    raw.origin AS origin_airport_id,
    raw.dest AS dest_airport_id,
    coalesce(cancelled_flag = 0 AND diverted_flag = 0, false) AS completed,
    fl_date IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND raw.op_unique_carrier IS NOT NULL
        AND raw.origin IS NOT NULL AND raw.dest IS NOT NULL AS keyed,
    list_count([
        dep_delay, arr_delay,
        taxi_out, taxi_in, crs_elapsed_time, actual_elapsed_time, air_time, distance,
        carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
    ]) = 13 AS measured,
    coalesce(least(
        taxi_out, taxi_in, crs_elapsed_time, actual_elapsed_time, air_time, distance,
        carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
    ) < 0, false) AS negative,
    CASE WHEN crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
        THEN fl_date + to_minutes(crs_dep_time // 100 * 60 + crs_dep_time % 100) END AS scheduled
FROM whole
