WITH described AS (FROM sales_facts)
SELECT doc_scope, year, content FROM {{summary_texts}} WHERE ends_with(doc_scope, '_breakdown')
