SELECT origin_airport_id AS airport,
    (row_number() OVER (PARTITION BY origin_airport_id ORDER BY dep_delay DESC, id))::INTEGER
        AS delay_rank,
    id, fl_date, op_unique_carrier, op_carrier_fl_num, dest_airport_id, dep_delay
FROM stored_flights
WHERE origin_airport_id IS NOT NULL AND dep_delay > 0
QUALIFY delay_rank <= 10
