-- The documents of the retrieval store, without their vectors.
WITH described AS MATERIALIZED {{preprocess_sales}}
FROM {{summary_texts}}
