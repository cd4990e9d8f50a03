WITH aged AS (SELECT *, max(sale_date) OVER () - sale_date AS age FROM {{priced_sales}}),
products AS (
    SELECT sku, coalesce(sum(units_sold), 0)::BIGINT AS units, avg(price_unit) AS avg_price,
           count(DISTINCT region) AS n_regions,
           coalesce(sum(units_sold) FILTER (age < 30), 0) AS recent,
           sum(units_sold) FILTER (age BETWEEN 30 AND 59) AS earlier,
           CASE WHEN count(DISTINCT price_unit) FILTER (units_sold IS NOT NULL) > 1
                THEN regr_slope(units_sold, price_unit) END AS price_slope
    FROM aged
    WHERE sku IS NOT NULL
    GROUP BY sku
), peaks AS (
    SELECT sku, month(sale_date)::INT AS peak_month
    FROM aged
    WHERE sale_date IS NOT NULL AND units_sold IS NOT NULL
    GROUP BY sku, peak_month
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY avg(units_sold) DESC, peak_month) = 1
)
SELECT sku, units, avg_price, n_regions,
       if(earlier > 0, 100 * (recent - earlier) / earlier, 0) AS growth_pct, peak_month, price_slope
FROM products LEFT JOIN peaks USING (sku)
