WITH compared AS (
    SELECT f.id, f.op_unique_carrier, f.dep_delay, avg(p.dep_delay) AS peer_mean
    FROM stored_flights f
    JOIN stored_flights p USING (origin_airport_id, fl_date)
    WHERE f.op_unique_carrier <> p.op_unique_carrier
        AND f.dep_delay IS NOT NULL AND p.dep_delay IS NOT NULL
    GROUP BY ALL
)
SELECT op_unique_carrier, count(*) AS flights, avg(dep_delay) AS own_delay,
    avg(peer_mean) AS peer_delay, count(*) FILTER (dep_delay < peer_mean) AS better_flights
FROM compared
GROUP BY ALL
