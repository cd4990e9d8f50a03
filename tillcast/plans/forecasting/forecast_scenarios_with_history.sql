WITH runs AS (
    SELECT sku, first(run_id ORDER BY issued_at DESC, run_id DESC) AS run_id
    FROM forecast_log
    WHERE model_name = 'seasonal'
    GROUP BY sku
), forecasts AS (
    SELECT DISTINCT sku, ds, 'forecast' AS kind, run_id, if(isfinite(yhat), yhat, NULL) AS units,
           if(isfinite(yhat_lower), yhat_lower, NULL) AS yhat_lower,
           if(isfinite(yhat_upper), yhat_upper, NULL) AS yhat_upper
    FROM forecast_log JOIN runs USING (sku, run_id)
), starts AS (SELECT sku, run_id, min(ds) AS first_day FROM forecasts GROUP BY ALL)
SELECT *, yhat_upper * 1.2 AS best_case, yhat_lower * 0.8 AS worst_case FROM forecasts
UNION ALL BY NAME
SELECT sku, ds, 'actual' AS kind, run_id, actual AS units
FROM {{product_days}} JOIN starts USING (sku)
WHERE ds < first_day
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY ds DESC) <= 90
