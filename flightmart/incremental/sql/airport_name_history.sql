-- uses: distinct_reports, mentions(distinct_reports)
WITH daily AS (
    SELECT id, fl_date, city, state
    FROM mentions_distinct_reports
    WHERE id IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND fl_date IS NOT NULL
    GROUP BY id, fl_date, city, state
    QUALIFY row_number() OVER (PARTITION BY id, fl_date ORDER BY count(*) DESC, city, state) = 1
),
changes AS (
    SELECT * FROM daily
    QUALIFY [city, state]
        IS DISTINCT FROM lag([city, state]) OVER (PARTITION BY id ORDER BY fl_date)
)
SELECT id, (row_number() OVER in_time)::INTEGER AS version, city, state,
    fl_date AS valid_from, lead(fl_date) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY id ORDER BY fl_date)
