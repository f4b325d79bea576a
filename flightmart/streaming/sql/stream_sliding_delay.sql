-- uses: reports
SELECT airport, window_start, window_start + INTERVAL 3 HOUR AS window_end,
    count(*) AS departures, count(*) FILTER (dep_delay > 0) AS late_departures,
    avg(dep_delay) AS avg_dep_delay
FROM (
    SELECT origin_airport_id AS airport, dep_delay,
        date_trunc('hour', reported_at) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM reports
    WHERE departs AND origin_airport_id IS NOT NULL AND dep_delay IS NOT NULL
)
GROUP BY ALL
