WITH totals AS (
    SELECT op_unique_carrier, cause, count(*) FILTER (amount > 0) AS flights,
        sum(greatest(amount, 0))::BIGINT AS delay_minutes
    FROM stored_flights UNPIVOT INCLUDE NULLS (
        amount FOR cause IN (
            carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
        )
    )
    GROUP BY ALL
)
SELECT *, delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY op_unique_carrier), 0)
    AS minutes_share
FROM totals
