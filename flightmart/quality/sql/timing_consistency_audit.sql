SELECT * FROM (
    SELECT id, 'elapsed', actual_elapsed_time::BIGINT, taxi_out::BIGINT + air_time + taxi_in
    FROM stored_flights
    UNION ALL
    SELECT id, 'arrival', arr_delay, dep_delay::BIGINT + actual_elapsed_time - crs_elapsed_time
    FROM stored_flights
    UNION ALL
    SELECT id, 'causes', arr_delay,
        carrier_delay::BIGINT + weather_delay + nas_delay + security_delay + late_aircraft_delay
    FROM stored_flights
    WHERE arr_delay >= 15
) AS checks (id, rule_name, recorded, expected)
WHERE recorded <> expected
