-- Each document's words, as written and with A-Z lowered.
SELECT
    *,
    list_transform(
        words, lambda word: translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS lowered
FROM (
    SELECT doc_id, source, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)
