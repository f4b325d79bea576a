-- Each document's lines, numbered from 0, and whether they hold a word.
SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS written
FROM (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT - 1 AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
)
