SELECT sku, sale_date AS ds, sum(coalesce(units_sold, 0))::BIGINT AS actual
FROM sales_facts
GROUP BY ALL
