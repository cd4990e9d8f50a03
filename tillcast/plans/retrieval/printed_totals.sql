-- The enclosing query's dated `described` rows, totalled at every grain and printed as text.
WITH exact AS (
    SELECT * REPLACE (if(isfinite(price_unit), price_unit, NULL)::DECIMAL(18, 4) AS price_unit,
                      units_sold::DECIMAL(19, 1) AS units_sold),
           year(sale_date)::INT AS year, month(sale_date)::INT AS month
    FROM described
    WHERE sale_date IS NOT NULL
)
SELECT concat_ws('_', if(year IS NULL, NULL, 'year'), if(month IS NULL, NULL, 'month'),
                 if(region IS NULL, NULL, 'region'), if(category IS NULL, NULL, 'category'),
                 if(brand IS NULL, NULL, 'brand'), if(sku IS NULL, NULL, 'sku'),
                 if(sale_date IS NULL, NULL, 'daily')) AS grain,
       year, month, region, category, brand, sku, sale_date,
       round_even(coalesce(sum(units_sold), 0), 0)::BIGINT AS units,
       round_even(coalesce(sum(units_sold * price_unit), 0), 0)::BIGINT AS revenue,
       coalesce(format('{:.2f}', round_even(sum(price_unit * 10000)::DOUBLE
                                            / (100 * count(price_unit)), 0) / 100), 'nan') AS price,
       coalesce(round_even(avg(stock_available), 0)::BIGINT::VARCHAR, 'nan') AS stock,
       round_even(coalesce(sum(promotion_flag), 0), 0)::BIGINT AS promotions,
       count(*) FILTER (promotion_flag = 1) AS promo_rows,
       min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT region) AS n_regions, count(DISTINCT sku) AS n_skus,
       list_sort(list_distinct(list(category))) AS categories
FROM exact
GROUP BY GROUPING SETS ((), (year), (year, region), (year, category), (year, region, category),
                        (year, month), (year, month, category),
                        (brand), (sale_date), (sku), (region))
HAVING count(*) > 0 AND list_count([region, category, brand, sku])
                        + bit_count(grouping(region, category, brand, sku)) = 4
