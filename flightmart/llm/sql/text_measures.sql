-- What the quality rules measure on a text before cleaning it.
-- uses: document_words, document_lines
WITH windows AS (
    SELECT doc_id, start, words[start:start + 2] AS three
    FROM document_words, unnest(range(1, len(words) - 1)) AS starts(start)
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM windows, range(3) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM document_lines
    WHERE written
    GROUP BY doc_id
), measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(array_to_string(words, '')) AS word_chars,
        len(regexp_extract_all(array_to_string(words, ''), '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM document_words LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM measured
