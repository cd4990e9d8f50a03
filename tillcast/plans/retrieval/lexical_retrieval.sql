WITH asked AS (
    SELECT question_id, term, sum(rarity) AS raw,
           raw / sqrt(sum(raw ^ 2) OVER (PARTITION BY question_id)) AS weight
    FROM (SELECT question_id, unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}]+')) AS term
          FROM analyst_questions)
    JOIN (SELECT DISTINCT term, rarity FROM {{document_terms}}) USING (term)
    GROUP BY question_id, term
), pairs AS (
    SELECT question_id, doc_id, 2 - 2 * sum(asked.weight * stored.weight) AS distance
    FROM asked JOIN {{document_term_vectors}} stored USING (term)
    GROUP BY ALL
)
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY round(distance, 9), doc_id))::INT
           AS rank_no,
       doc_id, distance
FROM pairs
QUALIFY rank_no <= 10
