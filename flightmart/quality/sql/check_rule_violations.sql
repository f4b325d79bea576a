SELECT id, measure, measure_value, count(*) OVER (PARTITION BY measure) AS rule_violations
FROM stored_flights UNPIVOT (
    measure_value FOR measure IN (
        taxi_out, taxi_in, crs_elapsed_time, actual_elapsed_time, air_time, distance,
        carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
    )
)
WHERE measure_value < 0
