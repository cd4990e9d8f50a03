SELECT row_id,
       price_unit * units_sold AS price_volume_ratio,
       price_unit / nullif(stock_available + 1, 0) AS price_stock_ratio,
       (promotion_flag * units_sold)::DOUBLE AS promotion_effect,
       promotion_flag * price_unit AS promotion_price_effect,
       delivery_days / nullif(stock_available + 1, 0) AS delivery_stock_ratio,
       (delivery_days * units_sold)::DOUBLE AS delivery_sales_ratio,
       (month(sale_date) * units_sold)::DOUBLE AS monthly_sales_trend,
       ((isodow(sale_date) >= 6)::INT * units_sold)::DOUBLE AS weekend_sales_boost
FROM {{priced_sales}}
