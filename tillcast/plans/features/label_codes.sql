-- Per row_id, the codes of its seven labels among the enclosing query's `training` rows.
WITH labels AS (
    FROM (SELECT row_id, sku, brand, segment, category, channel, region, pack_type FROM sales_facts)
    UNPIVOT INCLUDE NULLS (label FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
), vocabulary AS (
    SELECT DISTINCT column_name, label,
           dense_rank() OVER (PARTITION BY column_name ORDER BY label) - 1 AS code
    FROM labels SEMI JOIN training USING (row_id)
    WHERE label IS NOT NULL
)
PIVOT (FROM labels LEFT JOIN vocabulary USING (column_name, label))
ON column_name IN ('sku', 'brand', 'segment', 'category', 'channel', 'region', 'pack_type')
USING first(coalesce(code, -1)::INT) AS encoded
GROUP BY row_id
