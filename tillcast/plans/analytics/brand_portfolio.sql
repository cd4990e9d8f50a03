SELECT brand, coalesce(sum(units_sold), 0)::BIGINT AS units, avg(price_unit) AS avg_price,
       list_sort(list_distinct(list(category))) AS categories
FROM {{priced_sales}}
WHERE brand IS NOT NULL
GROUP BY brand
