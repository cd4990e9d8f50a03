-- The documents of the retrieval store once the weekly drops have been applied to it.
WITH described AS MATERIALIZED {{current_sales}}
FROM {{summary_texts}}
