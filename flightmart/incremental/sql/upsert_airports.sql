-- uses: ingest_airports
WITH delivered AS (
    SELECT id, count(*) AS names, min(city) AS city, min(state) AS state
    FROM ingest_airports
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT coalesce(s.id, d.id) AS id,
    if(names = 1, d.city, s.city) AS city,
    if(names = 1, d.state, s.state) AS state,
    CASE
        WHEN names > 1 THEN 'conflict'
        WHEN s.id IS NULL THEN 'inserted'
        WHEN names = 1 AND (d.city IS DISTINCT FROM s.city OR d.state IS DISTINCT FROM s.state)
            THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM stored_airports s
FULL JOIN delivered d ON s.id = d.id
