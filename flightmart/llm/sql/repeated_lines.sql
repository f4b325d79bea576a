-- Each text without the lines of three-line windows that occurred earlier in the corpus.
-- uses: document_lines
WITH windows AS (
    SELECT doc_id, position, list(line) OVER ahead AS three, list(position) OVER ahead AS positions
    FROM document_lines
    WHERE written
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT doc_id, positions
    FROM windows
    WHERE len(three) = 3
    QUALIFY row_number() OVER (PARTITION BY three ORDER BY doc_id, position) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(positions) AS position, true AS removed FROM later
)
SELECT
    doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (removed IS NULL), '') AS clean_text,
    count(*) FILTER (written) AS n_lines,
    coalesce(list(position ORDER BY position) FILTER (removed), []) AS removed_lines,
    count(removed) AS n_removed
FROM document_lines LEFT JOIN covered USING (doc_id, position)
GROUP BY doc_id
