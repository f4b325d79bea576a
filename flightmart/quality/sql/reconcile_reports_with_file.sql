-- uses: typed(raw_flights), latest_reports
WITH reported AS (SELECT *, [cancelled, diverted,
    dep_delay, taxi_out, taxi_in, arr_delay, crs_elapsed_time, actual_elapsed_time, air_time,
    distance, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
] AS version FROM latest_reports),
filed AS (SELECT *, [cancelled, diverted,
    dep_delay, taxi_out, taxi_in, arr_delay, crs_elapsed_time, actual_elapsed_time, air_time,
    distance, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
] AS version FROM typed_raw_flights WHERE keyed)
SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
    CASE WHEN count(f.version) = 0 THEN 'reports_only'
        WHEN count(r.version) = 0 THEN 'file_only' ELSE 'differs' END AS finding,
    max(report_id) AS report_id, count(f.version) AS file_rows
FROM reported r
FULL JOIN filed f
    USING (fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id)
WHERE fl_date IN (SELECT fl_date FROM reported INTERSECT SELECT fl_date FROM filed)
GROUP BY 1, 2, 3, 4, 5
HAVING NOT bool_or(r.version IS NOT DISTINCT FROM f.version)
