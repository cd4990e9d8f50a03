WITH known AS {{series_days}},
future AS (
    SELECT *, (SELECT max(ds) FROM known) + unnest(range(1, 31))::INT AS ds FROM {{index_models}}
)
SELECT sku, region, ds,
       (intercept + slope * (ds - DATE '2022-01-01'))
           * weekday_index[isodow(ds)] * month_index[month(ds)] AS yhat,
       yhat - 1.959964 * residual_std AS yhat_lower, yhat + 1.959964 * residual_std AS yhat_upper,
       yhat_upper * 1.2 AS best_case, yhat_lower * 0.8 AS worst_case
FROM future
