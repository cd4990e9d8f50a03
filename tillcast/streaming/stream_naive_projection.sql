WITH days AS (
    SELECT sku, sale_date, sum(coalesce(units_sold, 0)) AS units
    FROM {{merge_weekly_batches}}
    WHERE sku IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY sku, sale_date
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY sale_date DESC) <= 30
)
SELECT sku, count(*)::INT AS n_days, max(sale_date) AS last_date, avg(units) AS projected_units
FROM days
GROUP BY sku
