-- uses: reports
WITH late AS (
    SELECT origin_airport_id AS airport, reported_at, dep_delay,
        reported_at > lag(reported_at) OVER (PARTITION BY airport ORDER BY reported_at)
            + INTERVAL 60 MINUTE AS after_gap
    FROM reports
    WHERE departs AND origin_airport_id IS NOT NULL AND dep_delay > 0
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY airport ORDER BY reported_at) AS gaps
    FROM late
)
SELECT airport, min(reported_at) AS first_at, max(reported_at) AS last_at,
    count(*) AS late_departures, sum(dep_delay)::BIGINT AS total_delay
FROM numbered
GROUP BY airport, gaps
