-- Every question against every document, where both embeddings are usable.
SELECT question_id, filters, doc_id, metadata, content,
       list_sum([(q.embedding[i]::DOUBLE - d.embedding[i]::DOUBLE) ^ 2 FOR i IN range(1, 65)])
           AS distance
FROM analyst_questions q JOIN vector_docs d ON len(q.embedding) = len(d.embedding)
WHERE len(q.embedding) = 64 AND list_count(q.embedding) = 64 AND list_count(d.embedding) = 64
  AND isfinite(list_sum(q.embedding)) AND isfinite(list_sum(d.embedding))
