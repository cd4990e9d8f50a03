WITH shared AS (
    FROM {{forecast_residuals}}
    WHERE model_name IN ('seasonal', 'boosted')
    QUALIFY count(*) OVER (PARTITION BY sku, ds) = 2
), graded AS (
    SELECT sku, model_name, count(*) AS n_days, unnest(['mae', 'rmse', 'mape', 'r2']) AS metric,
           unnest([avg(abs(residual)), sqrt(avg(residual ^ 2)),
                   100 * avg(abs(residual / (actual + 1e-8))),
                   1 - avg(residual ^ 2) / nullif(var_pop(actual), 0)]) AS figure
    FROM shared
    GROUP BY sku, model_name
)
SELECT sku, metric, n_days, s.figure AS seasonal, b.figure AS boosted,
       CASE WHEN abs(seasonal - boosted) <= 1e-9 * greatest(abs(seasonal), abs(boosted))
                THEN if(metric = 'r2', 'seasonal', 'boosted')
            WHEN seasonal < boosted THEN if(metric = 'r2', 'boosted', 'seasonal')
            WHEN seasonal > boosted THEN if(metric = 'r2', 'seasonal', 'boosted') END AS best_model
FROM graded s JOIN graded b USING (sku, metric, n_days)
WHERE s.model_name = 'seasonal' AND b.model_name = 'boosted'
