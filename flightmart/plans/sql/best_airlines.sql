-- The airline with the lowest mean departure delay at each hub.
-- uses: at_hubs(:input)
SELECT a.id AS airport, a.city || ', ' || a.state AS location, op_unique_carrier AS airline,
    avg(dep_delay) AS average_departure_delay
FROM at_hubs_:input
JOIN stored_airports a ON a.id = origin_airport_id
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (
    PARTITION BY airport ORDER BY average_departure_delay NULLS LAST, airline NULLS LAST
) = 1
