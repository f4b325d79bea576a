SELECT airport, len(delays) AS flights,
    delays[(50 * len(delays) + 99) // 100] AS p50,
    delays[(90 * len(delays) + 99) // 100] AS p90,
    delays[(99 * len(delays) + 99) // 100] AS p99,
    delays[-1] AS max_delay
FROM (
    SELECT origin_airport_id AS airport, list(dep_delay ORDER BY dep_delay) AS delays
    FROM stored_flights
    WHERE origin_airport_id IS NOT NULL AND dep_delay IS NOT NULL
    GROUP BY ALL
)
