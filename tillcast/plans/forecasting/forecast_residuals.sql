SELECT model_name, sku, ds, run_id, (ds - issued_at::DATE)::INT AS days_ahead, yhat, actual,
       yhat - actual AS residual,
       CASE WHEN isfinite(yhat_lower) AND isfinite(yhat_upper)
            THEN actual BETWEEN yhat_lower AND yhat_upper END AS in_band
FROM {{latest_forecasts}} JOIN {{product_days}} USING (sku, ds)
