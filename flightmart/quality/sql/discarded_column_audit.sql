-- uses: typed(raw_flights)
WITH discarded AS (
    SELECT op_unique_carrier, fl_date, dep_delay, arr_delay, taxi_out, taxi_in,
        raw."year", raw."month", raw.day_of_month, raw.day_of_week, raw.crs_dep_time, raw.dep_time,
        raw.wheels_off, raw.wheels_on, raw.crs_arr_time, raw.arr_time
    FROM typed_raw_flights
),
numbers AS (
    SELECT op_unique_carrier, fl_date, dep_delay, arr_delay, taxi_out, taxi_in,
        TRY_CAST(trunc(TRY_CAST(regexp_extract(
            COLUMNS('year|month|week|_time|wheels'),
            '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$'
        ) AS DOUBLE)) AS INTEGER)::BIGINT
    FROM discarded
),
minutes AS (
    SELECT COLUMNS('carrier|date|delay|taxi|year|month|week'),
        CASE WHEN COLUMNS('_time|wheels') BETWEEN 0 AND 2400 AND COLUMNS('_time|wheels') % 100 < 60
            THEN COLUMNS('_time|wheels') // 100 * 60 + COLUMNS('_time|wheels') % 100 END
    FROM numbers
),
verdicts AS (
    SELECT op_unique_carrier, unnest([
        ('year', "year" <> year(fl_date)),
        ('month', "month" <> month(fl_date)),
        ('day_of_month', day_of_month <> day(fl_date)),
        ('day_of_week', day_of_week <> isodow(fl_date)),
        ('dep_time', (dep_time - crs_dep_time - dep_delay) % 1440 <> 0),
        ('wheels_off', (wheels_off - dep_time - taxi_out) % 1440 <> 0),
        ('wheels_on', (arr_time - wheels_on - taxi_in) % 1440 <> 0),
        ('arr_time', (arr_time - crs_arr_time - arr_delay) % 1440 <> 0)
    ]) AS verdict
    FROM minutes
)
SELECT op_unique_carrier, verdict[1] AS column_name, count(verdict[2]) AS checked,
    count(*) FILTER (verdict[2]) AS contradictions
FROM verdicts
GROUP BY ALL
