SELECT o.state AS origin_state, d.state AS dest_state, count(*) AS flights,
    sum(greatest(distance, 0))::BIGINT AS miles,
    count(*) / sum(count(*)) OVER (PARTITION BY o.state) AS origin_share
FROM stored_flights
LEFT JOIN stored_airports o ON o.id = origin_airport_id
LEFT JOIN stored_airports d ON d.id = dest_airport_id
GROUP BY o.state, d.state
