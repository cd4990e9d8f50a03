SELECT run_id, model_name, sku, count(*) AS n_days,
       sum(yhat) AS total_forecast, avg(yhat) AS daily_average,
       first(ds ORDER BY yhat DESC, ds) AS peak_day, max(yhat) AS peak_yhat,
       first(ds ORDER BY yhat, ds) AS low_day, min(yhat) AS low_yhat,
       (arg_max(yhat, ds) - arg_min(yhat, ds)) / nullif(arg_min(yhat, ds), 0) * 100
           AS trend_change_pct,
       CASE WHEN trend_change_pct > 5 THEN 'growing'
            WHEN trend_change_pct < -5 THEN 'declining' ELSE 'stable' END AS trend
FROM (SELECT DISTINCT * FROM forecast_log WHERE isfinite(yhat))
GROUP BY run_id, model_name, sku
