WITH months AS (
    SELECT op_unique_carrier, date_trunc('month', fl_date)::DATE AS month_start,
        count(*) AS flights, avg(if(dep_delay > 0, 1, 0)) AS late_share,
        avg(dep_delay) AS avg_dep_delay
    FROM stored_flights
    WHERE op_unique_carrier IS NOT NULL AND fl_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    (rank() OVER (PARTITION BY m.month_start ORDER BY m.late_share))::INTEGER AS month_rank,
    p.late_share AS previous_late_share
FROM months m
LEFT JOIN months p ON p.op_unique_carrier = m.op_unique_carrier
    AND p.month_start + INTERVAL 1 MONTH = m.month_start
