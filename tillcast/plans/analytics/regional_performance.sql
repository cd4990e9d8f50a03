SELECT region, coalesce(sum(units_sold), 0)::BIGINT AS units, avg(price_unit) AS avg_price,
       count(DISTINCT sku) AS n_skus, coalesce(sum(units_sold * price_unit), 0) AS revenue,
       units * avg_price AS revenue_approx
FROM {{priced_sales}}
WHERE region IS NOT NULL
GROUP BY region
