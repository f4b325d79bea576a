-- uses: all_flights, at_hubs(all_flights)
SELECT op_unique_carrier AS airline_code, count(*) AS flights,
    avg(dep_delay) AS average_departure_delay
FROM at_hubs_all_flights
GROUP BY ALL
