-- uses: ingest_airports, refreshed_hub_flights
SELECT a.id AS airport, a.city || ', ' || a.state AS location, op_unique_carrier AS airline,
    avg(dep_delay) AS average_departure_delay
FROM refreshed_hub_flights
JOIN ingest_airports a ON a.id = origin_airport_id
WHERE (SELECT count(*) = count(DISTINCT id) FROM ingest_airports)
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY airport ORDER BY average_departure_delay, airline) = 1
