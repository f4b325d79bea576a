-- Every non-blank archived line as a list of fields, beside the header of its file.
WITH split AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: trim(field, '"')
    ) AS fields
    FROM flight_csv_lines
    WHERE trim(line_text, ' ') <> ''
)
SELECT *, first(fields) OVER file AS header, row_number() OVER file > 1 AS is_record
FROM split
WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
