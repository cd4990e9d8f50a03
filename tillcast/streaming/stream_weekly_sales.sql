SELECT date_trunc('week', sale_date)::DATE AS week_start, sku, region, count(*) AS n_rows,
       coalesce(sum(units_sold), 0)::BIGINT AS units,
       coalesce(sum(units_sold * price_unit) FILTER (isfinite(price_unit)), 0) AS revenue,
       coalesce(sum(promotion_flag), 0)::BIGINT AS promotions,
       avg(price_unit) FILTER (isfinite(price_unit)) AS avg_price
FROM {{winning_entries}}
WHERE sale_date IS NOT NULL AND sku IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
