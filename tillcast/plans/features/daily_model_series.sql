WITH days AS (
    SELECT sale_date AS ds, coalesce(sum(units_sold), 0)::BIGINT AS y,
           avg(price_unit) AS price, avg(promotion_flag) AS promotion
    FROM {{priced_sales}}
    WHERE sale_date BETWEEN '2022-01-01' AND '2024-12-31'
    GROUP BY ds
), calendar AS (
    SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-01-30', INTERVAL 1 DAY))::DATE AS ds
)
SELECT ds, y,
       coalesce(last_value(price IGNORE NULLS) OVER (ORDER BY ds),
                last_value(price IGNORE NULLS) OVER (ORDER BY ds DESC)) AS price,
       coalesce(last_value(promotion IGNORE NULLS) OVER (ORDER BY ds),
                last_value(promotion IGNORE NULLS) OVER (ORDER BY ds DESC)) AS promotion
FROM calendar LEFT JOIN days USING (ds)
