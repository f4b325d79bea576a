-- uses: cleaned(raw_flights)
WITH loads AS (
    SELECT false AS is_new, * EXCLUDE (id) FROM stored_flights
    UNION ALL
    SELECT true, * FROM cleaned_raw_flights
),
cells AS (
    UNPIVOT loads ON COLUMNS('_delay|^taxi|_time|distance') INTO NAME measure VALUE value
),
counted AS (
    SELECT measure, value,
        count(*) FILTER (NOT is_new) AS earlier, count(*) FILTER (is_new) AS later
    FROM cells
    GROUP BY ALL
),
gaps AS (
    SELECT measure, abs(
        sum(later) OVER so_far / nullif(sum(later) OVER whole, 0)
        - sum(earlier) OVER so_far / nullif(sum(earlier) OVER whole, 0)
    ) AS gap
    FROM counted
    WINDOW whole AS (PARTITION BY measure), so_far AS (PARTITION BY measure ORDER BY value)
)
SELECT measure,
    count(*) FILTER (NOT is_new) AS values_before,
    count(*) FILTER (is_new) AS values_after,
    quantile_disc(value, 0.5) FILTER (NOT is_new) AS median_before,
    quantile_disc(value, 0.5) FILTER (is_new) AS median_after,
    (SELECT max(gap) FROM gaps WHERE gaps.measure = cells.measure) AS drift
FROM cells
GROUP BY measure
