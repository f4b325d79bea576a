-- Both ends of every raw record.
-- uses: typed(:input)
SELECT raw.origin AS id, string_split(raw.origin_city_name, ',')[1] AS city,
    raw.origin_state_nm AS state, fl_date, completed, raw
FROM typed_:input
UNION ALL
SELECT raw.dest, string_split(raw.dest_city_name, ',')[1],
    raw.dest_state_nm, fl_date, completed, raw
FROM typed_:input
