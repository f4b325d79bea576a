-- uses: orphan_flights
SELECT airport,
    count(*) FILTER (column_name = 'origin_airport_id') AS flights_from,
    count(*) FILTER (column_name = 'dest_airport_id') AS flights_to,
    (
        SELECT if(count(*) = 1, min(a.id), NULL) FROM stored_airports a
        WHERE upper(trim(a.id, ' ')) = upper(trim(airport, ' '))
    ) AS suggested_code
FROM orphan_flights
GROUP BY airport
