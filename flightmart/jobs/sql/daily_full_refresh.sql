-- uses: ingest_airports, refreshed_hub_flights
WITH counts (table_name, row_count) AS (
    SELECT unnest(['silver_table', 'flights_late_binary']), count(*) FROM cleaned_raw_flights
    UNION ALL
    SELECT 'airports_table', count(*) FROM ingest_airports
    UNION ALL
    SELECT 'top_airports', count(DISTINCT code)
    FROM (SELECT unnest([origin_airport_id, dest_airport_id]) AS code FROM cleaned_raw_flights)
    UNION ALL
    SELECT 'top5_airports_flights', count(*) FROM refreshed_hub_flights
    UNION ALL
    SELECT 'avg_delay_per_airline', count(DISTINCT op_unique_carrier) FROM refreshed_hub_flights
    UNION ALL
    SELECT 'least_delay_airline_per_airport', count(DISTINCT origin_airport_id)
    FROM refreshed_hub_flights
),
judged AS (
    SELECT *, (SELECT count(*) = count(DISTINCT id) FROM ingest_airports) AS published FROM counts
)
SELECT table_name,
    if(published OR table_name IN ('silver_table', 'airports_table'), row_count, NULL) AS row_count,
    published
FROM judged
