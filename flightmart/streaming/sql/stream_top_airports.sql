-- uses: reports
WITH flights AS (
    SELECT DISTINCT fl_date, op_unique_carrier, op_carrier_fl_num,
        origin_airport_id AS origin, dest_airport_id AS dest
    FROM reports
    WHERE keyed AND completed
)
SELECT id AS airport, city || ', ' || state AS location,
    count(*) FILTER (origin = id) AS flights_from, count(*) FILTER (dest = id) AS flights_to
FROM stored_airports
JOIN flights ON id IN (origin, dest)
GROUP BY ALL
