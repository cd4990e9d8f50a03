WITH moves AS (
    SELECT *, sign(actual - lag(actual) OVER w) = sign(yhat - lag(yhat) OVER w) AS agrees
    FROM {{forecast_residuals}}
    WINDOW w AS (PARTITION BY model_name, sku ORDER BY ds)
)
SELECT model_name, sku, count(*) AS n_days, avg(abs(residual)) AS mae,
       sqrt(avg(residual ^ 2)) AS rmse, avg(residual) AS bias,
       100 * avg(abs(residual / nullif(actual, 0))) AS mape,
       1 - avg(residual ^ 2) / nullif(var_pop(actual), 0) AS r2,
       1 - var_pop(residual) / nullif(var_pop(actual), 0) AS variance_explained,
       100 * avg(agrees::INT) AS directional_accuracy
FROM moves
GROUP BY ALL
