-- uses: at_hubs(stored_flights)
WITH ranked AS (
    SELECT origin_airport_id AS airport, op_unique_carrier AS airline, count(dep_delay) AS flights,
        avg(dep_delay) AS mean, var_samp(dep_delay) AS variance,
        row_number() OVER (
            PARTITION BY airport ORDER BY mean NULLS LAST, airline NULLS LAST
        ) AS place
    FROM at_hubs_stored_flights
    GROUP BY 1, 2
)
SELECT best.airport, a.city || ', ' || a.state AS location, best.airline, best.flights,
    other.airline AS runner_up, other.mean - best.mean AS margin,
    margin / nullif(sqrt(best.variance / best.flights + other.variance / other.flights), 0)
        AS z_score
FROM ranked best
JOIN stored_airports a ON a.id = best.airport
LEFT JOIN ranked other ON other.airport = best.airport AND other.place = 2
WHERE best.place = 1
