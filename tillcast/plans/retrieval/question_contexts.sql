-- What answer_questions returns, apart from the wording of prompt and fallback.
WITH found AS (
    SELECT question_id, list(doc_id ORDER BY distance, doc_id)[:10] AS ids,
           list(content ORDER BY distance, doc_id)[:10] AS texts, min(distance) AS best_distance
    FROM {{embedding_distances}}
    WHERE content IS NOT NULL
    GROUP BY question_id
)
SELECT question_id, coalesce(ids, []) AS doc_ids, array_to_string(texts, chr(10)) AS context,
       coalesce([left(t, 200) || '...' FOR t IN texts[:3]], []) AS sources, best_distance
FROM analyst_questions LEFT JOIN found USING (question_id)
