WITH counts AS (
    SELECT doc_id, term, count(*) AS term_count
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}]+')) AS term
          FROM vector_docs)
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY term) AS doc_count,
       ln((1 + (SELECT count(DISTINCT doc_id) FROM counts))
          / (1 + count(*) OVER (PARTITION BY term))) + 1 AS rarity
FROM counts
