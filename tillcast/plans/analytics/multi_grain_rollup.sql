SELECT coalesce(nullif(concat_ws('_',
           if(grouping(year) = 0, 'year', NULL), if(grouping(month) = 0, 'month', NULL),
           if(grouping(region) = 0, 'region', NULL), if(grouping(category) = 0, 'category', NULL)
       ), ''), 'overall') AS grain,
       year, month, region, category,
       count(*) AS n_rows, count(*) FILTER (promotion_flag = 1) AS promo_rows,
       coalesce(sum(units_sold), 0)::BIGINT AS units,
       coalesce(sum(units_sold * price_unit), 0) AS revenue, avg(price_unit) AS avg_price
FROM (SELECT *, year(sale_date)::INT AS year, month(sale_date)::INT AS month FROM {{priced_sales}})
WHERE sale_date IS NOT NULL
GROUP BY GROUPING SETS ((), (year), (year, region), (year, category), (year, region, category),
                        (year, month), (year, month, category))
HAVING n_rows > 0 AND (grouping(region) = 1 OR region IS NOT NULL)
                  AND (grouping(category) = 1 OR category IS NOT NULL)
