SELECT origin_airport_id, dest_airport_id,
    o.city || ', ' || o.state AS origin_location, d.city || ', ' || d.state AS dest_location,
    count(*) AS flights, count(DISTINCT op_unique_carrier) AS carriers,
    avg(if(dep_delay > 0, 1, 0)) AS late_share, avg(dep_delay) AS avg_dep_delay,
    avg(arr_delay) AS avg_arr_delay,
    avg(crs_elapsed_time::BIGINT - actual_elapsed_time) AS avg_padding
FROM stored_flights
LEFT JOIN stored_airports o ON o.id = origin_airport_id
LEFT JOIN stored_airports d ON d.id = dest_airport_id
WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
GROUP BY ALL
