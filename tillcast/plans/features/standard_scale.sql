WITH study AS (
    SELECT *, if(sale_date <= '2023-06-30', 'train', 'test') AS split
    FROM {{priced_sales}}
    WHERE sale_date BETWEEN '2022-01-01' AND '2024-12-31'
), cells AS (
    SELECT row_id, split, units_sold,
           unnest(['price_unit', 'promotion_flag', 'delivery_days', 'stock_available']) AS measure,
           unnest([price_unit, promotion_flag, delivery_days, stock_available]) AS x
    FROM study
), moments AS (
    SELECT measure, avg(x) AS mean, if(count(DISTINCT x) > 1, stddev_pop(x), 1) AS deviation
    FROM cells
    WHERE split = 'train'
    GROUP BY measure
), scaled AS (
    SELECT *, (x - mean) / deviation AS z,
           coalesce(z, median(z) OVER (PARTITION BY split, measure)) AS filled
    FROM cells LEFT JOIN moments USING (measure)
)
SELECT row_id, split, price_unit, promotion_flag, delivery_days, stock_available, units_sold
FROM (PIVOT scaled
      ON measure IN ('price_unit', 'promotion_flag', 'delivery_days', 'stock_available')
      USING first(filled) GROUP BY row_id, split, units_sold)
