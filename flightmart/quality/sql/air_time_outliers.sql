WITH centred AS (
    SELECT id, origin_airport_id, dest_airport_id, air_time,
        quantile_disc(air_time, 0.5) OVER route AS median_air_time
    FROM stored_flights
    WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL AND air_time IS NOT NULL
    WINDOW route AS (PARTITION BY origin_airport_id, dest_airport_id)
    QUALIFY count(*) OVER route >= 10
)
SELECT *, quantile_disc(abs(air_time::BIGINT - median_air_time), 0.5)
    OVER (PARTITION BY origin_airport_id, dest_airport_id) AS median_deviation
FROM centred
QUALIFY abs(air_time::BIGINT - median_air_time) > 6 * greatest(median_deviation, 1)
