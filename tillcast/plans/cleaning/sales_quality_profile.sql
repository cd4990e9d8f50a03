WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE row_id)::VARCHAR FROM {{priced_sales}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS frequency,
           column_name IN ('sku', 'brand', 'segment', 'category', 'channel', 'region', 'pack_type')
               AS is_label
    FROM cells
)
SELECT column_name,
       count(*) - count(cell) AS n_missing,
       count(DISTINCT cell) AS n_distinct,
       CASE WHEN NOT is_label THEN median(try_cast(cell AS DOUBLE)) END AS fill_number,
       CASE WHEN is_label THEN coalesce(first(cell ORDER BY frequency DESC, cell), 'Unknown') END
           AS fill_text
FROM counted
GROUP BY column_name, is_label
