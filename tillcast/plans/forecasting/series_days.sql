SELECT sku, region, sale_date AS ds, sale_date - DATE '2022-01-01' AS t,
       sum(coalesce(units_sold, 0))::DOUBLE AS y
FROM sales_facts
WHERE sku IS NOT NULL AND region IS NOT NULL AND sale_date BETWEEN '2022-01-01' AND '2024-12-31'
GROUP BY ALL
