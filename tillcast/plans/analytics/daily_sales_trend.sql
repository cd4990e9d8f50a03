SELECT *, CASE WHEN row_number() OVER (ORDER BY sale_date) >= 30
               THEN avg(units) OVER (ORDER BY sale_date ROWS 29 PRECEDING) END AS ma_30
FROM (SELECT sale_date, coalesce(sum(units_sold), 0)::BIGINT AS units,
             coalesce(sum(promotion_flag), 0)::BIGINT AS promotions,
             avg(price_unit) AS avg_price, avg(stock_available) AS avg_stock
      FROM {{priced_sales}}
      WHERE sale_date IS NOT NULL
      GROUP BY sale_date)
