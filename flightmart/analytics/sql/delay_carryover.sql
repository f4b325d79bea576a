-- uses: operated
WITH legs AS (
    SELECT * EXCLUDE (raw) FROM operated
    WHERE keyed AND scheduled IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
),
onward AS (
    SELECT op_unique_carrier, dep_delay, (
        SELECT i.arr_delay FROM legs i
        WHERE i.fl_date = l.fl_date AND i.op_unique_carrier = l.op_unique_carrier
            AND i.op_carrier_fl_num = l.op_carrier_fl_num
            AND i.dest_airport_id = l.origin_airport_id AND i.scheduled < l.scheduled
        ORDER BY i.scheduled DESC, i.arr_delay DESC
        LIMIT 1
    ) AS inbound_delay
    FROM legs l
)
SELECT op_unique_carrier, count(*) AS onward_legs,
    count(*) FILTER (inbound_delay > 0) AS inbound_late,
    count(*) FILTER (inbound_delay > 0 AND dep_delay > 0) AS both_late,
    sum(greatest(least(inbound_delay, dep_delay), 0))::BIGINT AS carried_minutes
FROM onward
WHERE inbound_delay IS NOT NULL
GROUP BY ALL
