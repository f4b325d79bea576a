SELECT op_unique_carrier, origin_airport_id, dest_airport_id,
    fl_date + 1 AS gap_start,
    lead(fl_date) OVER route - 1 AS gap_end,
    (lead(fl_date) OVER route - fl_date - 1)::INTEGER AS gap_days
FROM stored_flights
WHERE COLUMNS('fl_date|op_unique_carrier|airport_id') IS NOT NULL
WINDOW route AS (
    PARTITION BY op_unique_carrier, origin_airport_id, dest_airport_id ORDER BY fl_date
)
QUALIFY gap_days >= 7
