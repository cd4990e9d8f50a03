-- The enclosing query's dated `modelled` rows, with the list of their fourteen numeric inputs.
SELECT *, list_transform(
    [price_unit, promotion_flag, delivery_days, stock_available,
     year(sale_date), month(sale_date), quarter(sale_date),
     isodow(sale_date) - 1, day(sale_date), week(sale_date),
     lag(own, 1) OVER w, lag(own, 7) OVER w, lag(own, 14) OVER w, lag(own, 30) OVER w],
    lambda x: if(isfinite(x), x, 0)) AS inputs
FROM (SELECT *, if(sku IS NULL OR region IS NULL, NULL, units_sold) AS own FROM modelled)
WINDOW w AS (PARTITION BY sku, region ORDER BY sale_date, row_id)
