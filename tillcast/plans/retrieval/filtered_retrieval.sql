SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY distance, doc_id))::INT AS rank_no,
       doc_id, distance
FROM {{embedding_distances}}
WHERE (filters.year IS NULL OR filters.year = metadata.year)
  AND (filters.region IS NULL OR filters.region = metadata.region)
  AND (filters.category IS NULL OR filters.category = metadata.category)
  AND (filters.brand IS NULL OR filters.brand = metadata.brand)
  AND (filters.sku IS NULL OR filters.sku = metadata.sku)
QUALIFY rank_no <= 10
