SELECT doc_id, term, term_count, doc_count,
       term_count * rarity / sqrt(sum((term_count * rarity) ^ 2) OVER (PARTITION BY doc_id))
           AS weight
FROM {{document_terms}}
