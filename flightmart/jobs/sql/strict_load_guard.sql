-- uses: mentions(flight_reports), cleaned(flight_reports)
WITH airports AS (
    SELECT DISTINCT id, city, state FROM mentions_flight_reports
    WHERE regexp_full_match(raw.cancelled, ' *[+-]?0+ *')
        AND regexp_full_match(raw.diverted, ' *[+-]?0+ *')
),
faults AS (
    SELECT
        count(*) FILTER (
            (raw.cancelled IS NOT NULL AND cancelled IS NULL)
            OR (raw.diverted IS NOT NULL AND diverted IS NULL)
            OR regexp_matches(concat(raw.cancelled, raw.diverted), '[.eE]')
        ) AS bad_flag_rows,
        count(*) FILTER (
            completed AND NOT regexp_matches(raw.cancelled || raw.diverted, '[.eE]') AND (
                (raw.fl_date IS NOT NULL AND fl_date IS NULL)
                OR (raw.op_carrier_fl_num IS NOT NULL AND op_carrier_fl_num IS NULL)
                OR (raw.dep_delay IS NOT NULL AND dep_delay IS NULL)
                OR (raw.taxi_out IS NOT NULL AND taxi_out IS NULL)
                OR (raw.taxi_in IS NOT NULL AND taxi_in IS NULL)
                OR (raw.arr_delay IS NOT NULL AND arr_delay IS NULL)
                OR (raw.crs_elapsed_time IS NOT NULL AND crs_elapsed_time IS NULL)
                OR (raw.actual_elapsed_time IS NOT NULL AND actual_elapsed_time IS NULL)
                OR (raw.air_time IS NOT NULL AND air_time IS NULL)
                OR (raw.distance IS NOT NULL AND distance IS NULL)
                OR (raw.carrier_delay IS NOT NULL AND carrier_delay IS NULL)
                OR (raw.weather_delay IS NOT NULL AND weather_delay IS NULL)
                OR (raw.nas_delay IS NOT NULL AND nas_delay IS NULL)
                OR (raw.security_delay IS NOT NULL AND security_delay IS NULL)
                OR (raw.late_aircraft_delay IS NOT NULL AND late_aircraft_delay IS NULL)
            )
        ) AS bad_value_rows,
        (
            SELECT count(*)
            FROM (SELECT id FROM airports GROUP BY id HAVING count(*) > 1 OR id IS NULL)
        ) AS bad_airport_ids
    FROM typed_flight_reports
),
verdict AS (SELECT *, bad_flag_rows + bad_value_rows + bad_airport_ids = 0 AS published FROM faults)
SELECT *,
    CASE WHEN published THEN (SELECT count(*) FROM cleaned_flight_reports)
        ELSE (SELECT count(*) FROM stored_flights) END AS flights_after,
    CASE WHEN published THEN (SELECT count(*) FROM airports)
        ELSE (SELECT count(*) FROM stored_airports) END AS airports_after
FROM verdict
