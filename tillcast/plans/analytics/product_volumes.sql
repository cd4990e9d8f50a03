SELECT sku, coalesce(sum(units_sold), 0)::BIGINT AS units, avg(price_unit) AS avg_price,
       units * avg_price AS revenue_approx
FROM {{priced_sales}}
WHERE sku IS NOT NULL
GROUP BY sku
