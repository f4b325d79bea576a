-- The records of the files that have every required column.
-- uses: csv_read_by_header, csv_source_check
SELECT * FROM csv_read_by_header
WHERE file_name IN (SELECT file_name FROM csv_source_check WHERE loadable)
