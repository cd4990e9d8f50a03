-- The sixteen lags of the enclosing query's `unlagged`.
WITH packed AS (
    SELECT *, CASE WHEN sku IS NOT NULL AND region IS NOT NULL AND sale_date IS NOT NULL THEN {
                  sales: units_sold, price: if(isfinite(price_unit), price_unit, 0),
                  stock: stock_available, delivery: delivery_days
              } END AS own
    FROM unlagged
), shifted AS (
    SELECT row_id, lag(own, 1) OVER w AS a, lag(own, 7) OVER w AS b,
           lag(own, 14) OVER w AS c, lag(own, 30) OVER w AS d
    FROM packed
    WINDOW w AS (PARTITION BY sku, region, sale_date IS NULL ORDER BY sale_date, row_id)
), unpacked AS (
    SELECT row_id,
           a.sales AS lag_1_sales, a.price AS lag_1_price,
           a.stock AS lag_1_stock, a.delivery AS lag_1_delivery,
           b.sales AS lag_7_sales, b.price AS lag_7_price,
           b.stock AS lag_7_stock, b.delivery AS lag_7_delivery,
           c.sales AS lag_14_sales, c.price AS lag_14_price,
           c.stock AS lag_14_stock, c.delivery AS lag_14_delivery,
           d.sales AS lag_30_sales, d.price AS lag_30_price,
           d.stock AS lag_30_stock, d.delivery AS lag_30_delivery
    FROM shifted
)
SELECT coalesce(COLUMNS(*), 0) FROM unpacked
