-- uses: top_airports, avg_delay_per_airline, least_delay_airline_per_airport, flights_late_binary
SELECT model, row_count, coalesce(total, 0)::DOUBLE AS total
FROM (
    SELECT 'top_airports', count(*), sum(flights_from) FROM top_airports
    UNION ALL
    SELECT 'top5_airports_flights', count(*), sum(dep_delay) FROM at_hubs_stored_flights
    UNION ALL
    SELECT 'avg_delay_per_airline', count(*), sum(average_departure_delay)
    FROM avg_delay_per_airline
    UNION ALL
    SELECT 'least_delay_airline_per_airport', count(*), sum(average_departure_delay)
    FROM least_delay_airline_per_airport
    UNION ALL
    SELECT 'flights_late_binary', count(*), sum(is_late) FROM flights_late_binary
) AS totals (model, row_count, total)
