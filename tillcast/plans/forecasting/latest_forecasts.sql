FROM forecast_log
WHERE isfinite(yhat)
QUALIFY row_number() OVER (PARTITION BY model_name, sku, ds
                           ORDER BY issued_at DESC, run_id DESC) = 1
