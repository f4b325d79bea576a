SELECT a.id AS airport, a.city || ', ' || a.state AS location, op_unique_carrier AS airline,
    count(*) AS flights, avg(dep_delay) AS average_departure_delay,
    (row_number() OVER (PARTITION BY a.id ORDER BY avg(dep_delay), op_unique_carrier))::INTEGER
        AS airline_rank
FROM stored_flights
JOIN stored_airports a ON a.id = origin_airport_id
WHERE op_unique_carrier IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 20
