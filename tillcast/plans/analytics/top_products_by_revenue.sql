SELECT sku, (row_number() OVER (ORDER BY revenue_approx DESC, sku))::INT AS rank_no,
       units, avg_price, revenue_approx
FROM {{product_volumes}}
WHERE revenue_approx IS NOT NULL
QUALIFY rank_no <= 10
