WITH days AS (
    SELECT origin_airport_id AS airport, fl_date, count(*) AS flights,
        avg(dep_delay) AS avg_dep_delay, sum(greatest(weather_delay, 0))::BIGINT AS weather_minutes
    FROM stored_flights
    WHERE dep_delay IS NOT NULL
    GROUP BY ALL
)
SELECT d.airport, d.fl_date, d.flights, d.avg_dep_delay, avg(b.avg_dep_delay) AS baseline_delay,
    stddev_samp(b.avg_dep_delay) AS baseline_stddev, d.weather_minutes
FROM days d
JOIN days b ON b.airport = d.airport AND d.fl_date - b.fl_date BETWEEN 1 AND 28
GROUP BY ALL
HAVING count(*) >= 14 AND d.avg_dep_delay - baseline_delay > 3 * greatest(baseline_stddev, 1)
