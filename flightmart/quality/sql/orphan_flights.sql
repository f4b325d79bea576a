SELECT id, column_name, airport
FROM stored_flights UNPIVOT (airport FOR column_name IN (origin_airport_id, dest_airport_id))
WHERE airport NOT IN (SELECT id FROM stored_airports)
