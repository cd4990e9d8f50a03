SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY distance, doc_id))::INT AS rank_no,
       doc_id, distance
FROM {{embedding_distances}}
QUALIFY rank_no <= 10
