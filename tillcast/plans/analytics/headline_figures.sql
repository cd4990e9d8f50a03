-- The headline figures of the enclosing query's `reported` rows.
WITH aged AS (
    SELECT * REPLACE (CASE WHEN isfinite(price_unit) THEN price_unit END AS price_unit),
           max(sale_date) OVER () - sale_date AS age
    FROM reported
)
SELECT count(*) AS n_rows,
       coalesce(sum(units_sold), 0) AS total_units,
       coalesce(sum(units_sold * price_unit), 0) AS total_revenue,
       total_revenue / nullif(total_units, 0) AS revenue_per_unit,
       avg(price_unit) AS avg_price,
       max(price_unit) - min(price_unit) AS price_range,
       count(DISTINCT sku) AS n_skus,
       count(DISTINCT brand) AS n_brands,
       coalesce(sum(promotion_flag), 0) AS promotions,
       max(sale_date) AS latest_date,
       coalesce(sum(units_sold) FILTER (age < 30), 0) AS last_30_units,
       coalesce(sum(units_sold) FILTER (age BETWEEN 30 AND 59), 0) AS prev_30_units,
       if(prev_30_units > 0, 100 * (last_30_units - prev_30_units) / prev_30_units, 0) AS growth_pct
FROM aged
