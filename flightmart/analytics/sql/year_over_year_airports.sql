-- uses: cleaned(raw_flights)
WITH earlier AS (
    SELECT origin_airport_id AS airport, count(*) AS flights, avg(dep_delay) AS delay,
        rank() OVER (ORDER BY count(*) DESC) AS place
    FROM stored_flights
    WHERE origin_airport_id IS NOT NULL
    GROUP BY 1
),
later AS (
    SELECT origin_airport_id AS airport, count(*) AS flights, avg(dep_delay) AS delay,
        rank() OVER (ORDER BY count(*) DESC) AS place
    FROM cleaned_raw_flights
    GROUP BY 1
)
SELECT airport, coalesce(e.flights, 0) AS flights_before, coalesce(l.flights, 0) AS flights_after,
    e.delay AS avg_delay_before, l.delay AS avg_delay_after,
    e.place::INTEGER AS rank_before, l.place::INTEGER AS rank_after
FROM earlier e
FULL JOIN later l USING (airport)
