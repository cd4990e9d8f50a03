WITH described AS (FROM sales_facts)
SELECT doc_scope, brand, sale_date, sku, region, content
FROM {{summary_texts}}
WHERE doc_scope IN ('brand', 'daily', 'sku', 'region')
