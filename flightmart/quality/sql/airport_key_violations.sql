-- uses: distinct_reports, mentions(distinct_reports)
SELECT id, city, state, if(id IS NULL, 'null_key', 'repeated_key') AS violation,
    count(*) AS mentions, count(*) OVER (PARTITION BY id) AS variants
FROM mentions_distinct_reports
WHERE completed
GROUP BY id, city, state
QUALIFY id IS NULL OR variants > 1
