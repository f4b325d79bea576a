-- uses: operated
SELECT origin_airport_id AS airport, isodow(scheduled)::INTEGER AS dep_weekday,
    hour(scheduled)::INTEGER AS dep_hour, count(*) AS flights, avg(dep_delay) AS avg_dep_delay,
    avg(if(dep_delay > 0, 1, 0)) AS late_share
FROM operated
WHERE origin_airport_id IS NOT NULL AND scheduled IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY ALL
