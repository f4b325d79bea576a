WITH counted AS (
    SELECT column_name, text, count(*) AS cells
    FROM raw_flights UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
    UNION ALL
    SELECT column_name, NULL, 0 FROM (DESCRIBE raw_flights)
),
judged AS (
    SELECT *, CASE
        WHEN column_name = 'fl_date'
            THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND text NOT LIKE '0000%' AND TRY_CAST(text AS DATE) IS NOT NULL
        WHEN regexp_matches(
            column_name, 'fl_num|_delay|^taxi|elapsed|air_time|distance|cancelled|diverted'
        )
            THEN regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS INTEGER) IS NOT NULL
    END AS readable
    FROM counted
)
SELECT column_name,
    (sum(cells) FILTER (text IS NULL))::BIGINT AS null_count,
    count(text) AS distinct_count,
    max(length(text))::INTEGER AS max_length,
    first(text ORDER BY cells DESC, text) FILTER (text IS NOT NULL) AS top_value,
    max(cells) FILTER (text IS NOT NULL) AS top_count,
    sum((NOT readable)::INTEGER * if(text IS NULL, 0, cells))::BIGINT AS unreadable_count
FROM judged
GROUP BY column_name
