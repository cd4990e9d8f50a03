WITH measured AS (
    UNPIVOT (SELECT row_id, price_unit, delivery_days::DOUBLE AS delivery_days,
                    stock_available::DOUBLE AS stock_available, units_sold::DOUBLE AS units_sold
             FROM {{priced_sales}})
    ON COLUMNS(* EXCLUDE row_id) INTO NAME measure VALUE measure_value
), fences AS (
    SELECT measure, quantile_cont(measure_value, [0.25, 0.75]) AS q,
           q[1] - 3 * (q[2] - q[1]) AS lower_fence, q[2] + 3 * (q[2] - q[1]) AS upper_fence
    FROM measured
    GROUP BY measure
)
SELECT row_id, measure, measure_value, lower_fence, upper_fence
FROM measured JOIN fences USING (measure)
WHERE measure_value NOT BETWEEN lower_fence AND upper_fence
