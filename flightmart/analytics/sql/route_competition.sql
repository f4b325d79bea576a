WITH shares AS (
    SELECT least(origin_airport_id, dest_airport_id) AS airport_a,
        greatest(origin_airport_id, dest_airport_id) AS airport_b,
        op_unique_carrier, count(*) AS own,
        count(*) / sum(count(*)) OVER (PARTITION BY airport_a, airport_b) AS share
    FROM stored_flights
    WHERE op_unique_carrier IS NOT NULL AND origin_airport_id <> dest_airport_id
    GROUP BY 1, 2, 3
)
SELECT airport_a, airport_b, sum(own)::BIGINT AS flights, count(*) AS carriers,
    first(op_unique_carrier ORDER BY own DESC, op_unique_carrier) AS leader,
    max(share) AS leader_share, sum(share * share) AS concentration
FROM shares
GROUP BY ALL
