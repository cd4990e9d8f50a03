WITH reported AS MATERIALIZED {{preprocess_sales}},
kpis AS (
    UNPIVOT (SELECT COLUMNS(['total_units', 'total_revenue', 'avg_price', 'n_skus', 'n_brands',
                             'promotions', 'growth_pct'])::DOUBLE
             FROM {{headline_figures}})
    ON COLUMNS(*) INTO NAME item VALUE figure
),
days AS (SELECT sale_date::VARCHAR AS item, sum(units_sold) AS units FROM reported GROUP BY 1),
months AS (SELECT item[:7] AS item, sum(units) AS units FROM days GROUP BY 1)
SELECT 'kpi' AS panel, item, figure FROM kpis
UNION ALL
(SELECT 'top_product', sku, sum(units_sold) FROM reported GROUP BY sku ORDER BY 3 DESC, sku LIMIT 3)
UNION ALL SELECT 'region', region, sum(units_sold) FROM reported GROUP BY region
UNION ALL SELECT 'category', category, sum(units_sold) FROM reported GROUP BY category
UNION ALL SELECT 'daily', item, units FROM days
UNION ALL
SELECT 'daily_ma30', item, CASE WHEN row_number() OVER (ORDER BY item) >= 30
                                THEN avg(units) OVER (ORDER BY item ROWS 29 PRECEDING) END
FROM days
UNION ALL SELECT 'season', month(sale_date)::VARCHAR, avg(units_sold) FROM reported GROUP BY 2
UNION ALL
SELECT 'monthly_growth', item, 100 * (units / nullif(lag(units) OVER (ORDER BY item), 0) - 1)
FROM months
