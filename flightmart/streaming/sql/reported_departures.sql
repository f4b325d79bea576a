-- The flights whose latest report says that they left, and how late.
-- uses: latest_reports
SELECT * FROM latest_reports WHERE completed AND dep_delay IS NOT NULL
