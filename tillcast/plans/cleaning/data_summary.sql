WITH splits(split, since, until) AS (VALUES
    ('all', NULL, NULL),
    ('train', DATE '2022-01-01', DATE '2023-06-30'),
    ('validation', DATE '2023-03-31', DATE '2023-06-30'),
    ('test', DATE '2023-07-01', DATE '2024-12-31')
)
SELECT split, count(row_id) AS total_records,
       min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(DISTINCT sku) AS unique_products, count(DISTINCT brand) AS unique_brands,
       count(DISTINCT region) AS unique_regions,
       coalesce(sum(units_sold), 0)::BIGINT AS total_sales,
       coalesce(sum(units_sold) FILTER (sale_date IS NOT NULL), 0)
           / nullif(count(DISTINCT sale_date), 0) AS avg_sales_per_day
FROM splits LEFT JOIN sales_facts ON split = 'all' OR sale_date BETWEEN since AND until
GROUP BY split
