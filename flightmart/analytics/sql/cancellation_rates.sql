-- uses: typed(raw_flights)
SELECT op_unique_carrier, date_trunc('month', fl_date)::DATE AS month_start,
    count(*) AS flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER (cancelled = 0 AND diverted = 1) AS diverted_flights,
    count(*) FILTER (cancelled = 1 AND raw.cancellation_code = 'A') AS by_carrier,
    count(*) FILTER (cancelled = 1 AND raw.cancellation_code = 'B') AS by_weather,
    count(*) FILTER (cancelled = 1 AND raw.cancellation_code = 'C') AS by_nas,
    count(*) FILTER (cancelled = 1 AND raw.cancellation_code = 'D') AS by_security,
    cancelled_flights - by_carrier - by_weather - by_nas - by_security AS by_other,
    cancelled_flights / flights AS cancelled_share
FROM (SELECT DISTINCT * FROM typed_raw_flights)
WHERE op_unique_carrier IS NOT NULL AND fl_date IS NOT NULL
    AND cancelled_flag IN (0, 1) AND diverted_flag IN (0, 1)
GROUP BY 1, 2
