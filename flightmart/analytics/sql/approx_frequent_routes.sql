SELECT op_unique_carrier, origin_airport_id, dest_airport_id, count(*) AS estimated_flights,
    (sum(count(*)) OVER ())::BIGINT AS total_flights
FROM stored_flights
WHERE COLUMNS('op_unique_carrier|airport_id') IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY estimated_flights * 500 >= total_flights
