-- uses: operated
WITH RECURSIVE legs AS (
    SELECT fl_date, origin_airport_id AS origin, dest_airport_id AS dest, scheduled,
        scheduled + to_minutes(crs_elapsed_time) AS arrives
    FROM operated
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND scheduled IS NOT NULL
        AND crs_elapsed_time >= 1
),
journeys AS (
    SELECT fl_date, origin AS hub, dest AS airport, arrives FROM legs
    WHERE origin = (SELECT origin FROM legs GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)
    UNION
    SELECT j.fl_date, j.hub, l.dest, l.arrives
    FROM journeys j
    JOIN legs l ON l.fl_date = j.fl_date AND l.origin = j.airport
        AND l.scheduled >= j.arrives + INTERVAL 45 MINUTE
)
SELECT fl_date, airport, hub, min(arrives) AS earliest_arrival
FROM journeys
WHERE airport <> hub
GROUP BY ALL
