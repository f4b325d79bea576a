-- uses: operated
WITH flying AS (
    SELECT op_unique_carrier, date_trunc('month', fl_date)::DATE AS month_start,
        scheduled + to_minutes(dep_delay) AS leaves,
        leaves + to_minutes(actual_elapsed_time) AS arrives
    FROM operated
    WHERE op_unique_carrier IS NOT NULL AND leaves IS NOT NULL AND actual_elapsed_time >= 1
),
counted AS (
    SELECT *, (
        SELECT count(*) FROM flying o
        WHERE o.op_unique_carrier = f.op_unique_carrier AND o.month_start = f.month_start
            AND o.leaves <= f.leaves AND f.leaves < o.arrives
    ) AS under_way
    FROM flying f
)
SELECT op_unique_carrier, month_start, count(*) AS flights, max(under_way) AS peak_flights,
    first(leaves ORDER BY under_way DESC, leaves) AS peak_at
FROM counted
GROUP BY ALL
