-- Without the ids, which are free to differ.
-- uses: loadable_records, cleaned(loadable_records)
SELECT * FROM cleaned_loadable_records
