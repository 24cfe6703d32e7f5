-- uses: document_words
WITH tokens AS (SELECT doc_id, unnest(list_append(folded, ' ')) AS token FROM document_words),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE doc_id NOT IN (FROM held_out) GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, any_value(n) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id
