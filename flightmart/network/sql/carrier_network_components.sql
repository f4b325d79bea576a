WITH RECURSIVE links AS (
    SELECT DISTINCT op_unique_carrier,
        unnest([origin_airport_id, dest_airport_id]) AS here,
        unnest([dest_airport_id, origin_airport_id]) AS there
    FROM stored_flights
    WHERE COLUMNS('op_unique_carrier|airport_id') IS NOT NULL
),
reach AS (
    SELECT op_unique_carrier, here AS airport, here FROM links
    UNION
    SELECT op_unique_carrier, airport, there FROM reach JOIN links USING (op_unique_carrier, here)
)
SELECT op_unique_carrier, airport, min(here) AS component, count(*) AS component_size
FROM reach
GROUP BY ALL
