-- uses: operated
WITH legs AS (
    SELECT op_unique_carrier, origin_airport_id AS origin, dest_airport_id AS dest,
        dep_delay, arr_delay, epoch(scheduled)::BIGINT // 60 AS departs,
        departs + crs_elapsed_time AS arrives
    FROM operated
    WHERE crs_elapsed_time >= 1 AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
)
SELECT a.dest AS airport, a.op_unique_carrier, count(*) AS connections,
    count(*) FILTER (d.departs + d.dep_delay - a.arrives - a.arr_delay < 30) AS missed
FROM legs a
JOIN legs d ON d.origin = a.dest AND d.op_unique_carrier = a.op_unique_carrier
    AND d.dest <> a.origin AND d.departs BETWEEN a.arrives + 45 AND a.arrives + 120
GROUP BY ALL
