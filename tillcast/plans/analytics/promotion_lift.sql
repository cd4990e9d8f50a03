SELECT dimension, member,
       count(units_sold) FILTER (promotion_flag = 1) AS promo_rows,
       count(units_sold) FILTER (promotion_flag = 0) AS regular_rows,
       avg(units_sold) FILTER (promotion_flag = 1) AS promo_avg,
       avg(units_sold) FILTER (promotion_flag = 0) AS regular_avg,
       CASE WHEN promo_rows = 0 OR regular_rows = 0 THEN NULL
            WHEN regular_avg > 0 THEN 100 * (promo_avg - regular_avg) / regular_avg
            ELSE 0 END AS lift_pct
FROM (FROM {{member_sales}} UNION ALL SELECT *, 'all', 'all' FROM sales_facts)
GROUP BY dimension, member
