WITH actuals AS (
    SELECT sku, sale_date AS ds, sum(coalesce(units_sold, 0)) AS actual
    FROM {{winning_entries}}
    WHERE sale_date >= '2025-01-06'
    GROUP BY ALL
)
SELECT model_name, date_trunc('week', ds)::DATE AS week_start, count(*) AS n_pairs,
       avg(abs(yhat - actual)) AS mae, sqrt(avg((yhat - actual) ^ 2)) AS rmse,
       avg(yhat - actual) AS bias
FROM actuals JOIN {{latest_forecasts}} USING (sku, ds)
GROUP BY ALL
