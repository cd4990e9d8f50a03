WITH described AS (FROM sales_facts)
SELECT doc_scope, year, month, region, category, content
FROM {{summary_texts}}
WHERE starts_with(doc_scope, 'year_') AND NOT ends_with(doc_scope, '_breakdown')
