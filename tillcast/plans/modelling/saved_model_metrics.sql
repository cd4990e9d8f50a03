WITH moves AS (
    SELECT *, sign(actual - lag(actual) OVER w) = sign(predicted - lag(predicted) OVER w) AS agrees
    FROM {{score_saved_model}} JOIN sales_facts USING (row_id)
    WHERE actual IS NOT NULL
    WINDOW w AS (ORDER BY sale_date, sku NULLS LAST, region NULLS LAST, row_id)
)
SELECT count(*) AS n_rows, min(sale_date) AS first_date, max(sale_date) AS last_date,
       avg(abs(residual)) AS mae, avg(residual ^ 2) AS mse, sqrt(mse) AS rmse,
       avg(residual) AS bias, 100 * avg(abs(residual / (actual + 1e-8))) AS mape,
       100 * avg(abs(residual / nullif(actual, 0))) AS mape_nonzero,
       1 - mse / nullif(var_pop(actual), 0) AS r2,
       1 - var_pop(residual) / nullif(var_pop(actual), 0) AS variance_explained,
       avg(actual) AS mean_true, avg(predicted) AS mean_pred,
       stddev_pop(actual) AS std_true, stddev_pop(predicted) AS std_pred,
       100 * avg(agrees::INT) AS directional_accuracy
FROM moves
