-- uses: csv_fields
WITH files AS (
    SELECT file_name, coalesce(any_value(header), []) AS names, [
        'year', 'month', 'day_of_month', 'day_of_week', 'fl_date', 'op_unique_carrier',
        'op_carrier_fl_num', 'origin', 'origin_city_name', 'origin_state_nm', 'dest',
        'dest_city_name', 'dest_state_nm', 'crs_dep_time', 'dep_time', 'dep_delay', 'taxi_out',
        'wheels_off', 'wheels_on', 'taxi_in', 'crs_arr_time', 'arr_time', 'arr_delay',
        'cancelled', 'cancellation_code', 'diverted', 'crs_elapsed_time', 'actual_elapsed_time',
        'air_time', 'distance', 'carrier_delay', 'weather_delay', 'nas_delay', 'security_delay',
        'late_aircraft_delay'
    ] AS required,
        count(*) FILTER (is_record) AS records,
        count(*) FILTER (len(fields) < len(header)) AS short_records,
        count(*) FILTER (len(fields) > len(header)) AS long_records
    FROM (SELECT DISTINCT file_name FROM flight_csv_lines)
    LEFT JOIN csv_fields USING (file_name)
    GROUP BY file_name
)
SELECT file_name,
    list_sort([n FOR n IN required IF NOT list_contains(names, n)]) AS missing_columns,
    list_sort(list_distinct(
        [n FOR n IN names IF n <> '' AND NOT list_contains(required, n)]
    )) AS unknown_columns,
    records, short_records, long_records, len(missing_columns) = 0 AS loadable
FROM files
