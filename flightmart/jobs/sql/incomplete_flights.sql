-- uses: typed(raw_flights)
WITH inspected AS (
    SELECT raw, list_sort([
        ('op_unique_carrier', raw.op_unique_carrier, false),
        ('origin', raw.origin, false),
        ('dest', raw.dest, false),
        ('fl_date', raw.fl_date, fl_date IS NULL),
        ('op_carrier_fl_num', raw.op_carrier_fl_num, op_carrier_fl_num IS NULL),
        ('dep_delay', raw.dep_delay, dep_delay IS NULL),
        ('taxi_out', raw.taxi_out, taxi_out IS NULL),
        ('taxi_in', raw.taxi_in, taxi_in IS NULL),
        ('arr_delay', raw.arr_delay, arr_delay IS NULL),
        ('crs_elapsed_time', raw.crs_elapsed_time, crs_elapsed_time IS NULL),
        ('actual_elapsed_time', raw.actual_elapsed_time, actual_elapsed_time IS NULL),
        ('air_time', raw.air_time, air_time IS NULL),
        ('distance', raw.distance, distance IS NULL),
        ('carrier_delay', raw.carrier_delay, carrier_delay IS NULL),
        ('weather_delay', raw.weather_delay, weather_delay IS NULL),
        ('nas_delay', raw.nas_delay, nas_delay IS NULL),
        ('security_delay', raw.security_delay, security_delay IS NULL),
        ('late_aircraft_delay', raw.late_aircraft_delay, late_aircraft_delay IS NULL)
    ]) AS cells
    FROM typed_raw_flights
    WHERE completed AND NOT (keyed AND measured)
)
SELECT raw.fl_date, raw.op_unique_carrier, raw.op_carrier_fl_num, raw.origin, raw.dest,
    [cell[1] FOR cell IN cells IF cell[2] IS NULL] AS missing_columns,
    [cell[1] FOR cell IN cells IF cell[2] IS NOT NULL AND cell[3]] AS unreadable_columns
FROM inspected
