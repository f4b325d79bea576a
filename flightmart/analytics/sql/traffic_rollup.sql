SELECT
    CASE grouping(a.state, a.city, a.id)
        WHEN 0 THEN 'airport' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total' END AS level,
    a.state, a.city, a.id AS airport, count(*) AS flights,
    count(*) FILTER (dep_delay > 0) AS late_flights, avg(dep_delay) AS avg_dep_delay
FROM stored_flights
JOIN stored_airports a ON a.id = origin_airport_id
GROUP BY ROLLUP (a.state, a.city, a.id)
HAVING count(*) > 0
