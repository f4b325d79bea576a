-- Each text's log10 probability under the add-one token frequencies of the training texts.
-- uses: document_words, folds
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(lowered, '')) AS token
    FROM document_words JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
