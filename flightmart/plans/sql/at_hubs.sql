-- The flights that leave the five stored airports with the most departures.
SELECT * FROM :input
WHERE origin_airport_id IN (
    SELECT origin_airport_id FROM :input
    WHERE origin_airport_id IN (SELECT id FROM stored_airports)
    GROUP BY origin_airport_id
    ORDER BY count(*) DESC, origin_airport_id
    LIMIT 5
)
