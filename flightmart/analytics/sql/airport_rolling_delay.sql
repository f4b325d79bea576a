SELECT DISTINCT origin_airport_id AS airport, fl_date,
    count(*) OVER one_day AS flights, avg(dep_delay) OVER one_day AS avg_dep_delay,
    count(*) OVER seven_days AS flights_7d, avg(dep_delay) OVER seven_days AS avg_dep_delay_7d
FROM stored_flights
WHERE origin_airport_id IS NOT NULL AND fl_date IS NOT NULL
WINDOW one_day AS (PARTITION BY origin_airport_id, fl_date),
    seven_days AS (PARTITION BY origin_airport_id ORDER BY fl_date RANGE INTERVAL 6 DAY PRECEDING)
