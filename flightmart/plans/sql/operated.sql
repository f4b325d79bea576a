-- The distinct completed records of the yearly file.
-- uses: typed(raw_flights)
SELECT DISTINCT * FROM typed_raw_flights WHERE completed
