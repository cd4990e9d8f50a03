WITH versions AS (
    SELECT *, true AS is_old, row_id IN (SELECT row_id FROM {{winning_entries}}) AS touches
    FROM sales_facts
    UNION ALL BY NAME
    SELECT *, false AS is_old, origin != 'kept' AS touches FROM {{merge_weekly_batches}}
)
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, category,
       count(*) FILTER (is_old) AS old_rows,
       coalesce(sum(units_sold) FILTER (is_old), 0)::BIGINT AS old_units,
       count(*) FILTER (NOT is_old) AS new_rows,
       coalesce(sum(units_sold) FILTER (NOT is_old), 0)::BIGINT AS new_units,
       avg(price_unit) FILTER (NOT is_old AND isfinite(price_unit)) AS new_avg_price
FROM versions
WHERE sale_date IS NOT NULL AND category IS NOT NULL
GROUP BY year, month, category
HAVING bool_or(touches)
