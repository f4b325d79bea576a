WITH numbered AS (
    SELECT *, sum(if(dep_delay > 0, 0, 1)) OVER (
        PARTITION BY op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id
        ORDER BY fl_date, id
    ) AS punctual_before
    FROM stored_flights
    WHERE COLUMNS('fl_date|^op_|airport_id') IS NOT NULL
)
SELECT op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
    first(id ORDER BY fl_date, id) AS first_id, min(fl_date) AS first_date,
    max(fl_date) AS last_date, count(*) AS flights, sum(dep_delay)::BIGINT AS total_delay
FROM numbered
WHERE dep_delay > 0
GROUP BY 1, 2, 3, 4, punctual_before
HAVING count(*) >= 5
