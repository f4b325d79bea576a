-- uses: operated
WITH taxiing AS (
    SELECT origin_airport_id AS airport, taxi_out, scheduled + to_minutes(dep_delay) AS leaves,
        leaves + to_minutes(taxi_out) AS takes_off
    FROM operated
    WHERE airport IS NOT NULL AND leaves IS NOT NULL AND taxi_out >= 1
),
queued AS (
    SELECT *, (
        SELECT count(*) - 1 FROM taxiing o
        WHERE o.airport = f.airport AND o.leaves <= f.leaves AND f.leaves < o.takes_off
    ) AS others_taxiing
    FROM taxiing f
)
SELECT airport, others_taxiing, count(*) AS flights, avg(taxi_out) AS avg_taxi_out
FROM queued
GROUP BY ALL
