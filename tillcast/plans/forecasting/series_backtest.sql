WITH all_days AS {{series_days}},
known AS (FROM all_days WHERE ds <= '2023-06-30'),
naive AS (
    SELECT sku, region, list_avg(list(y ORDER BY ds DESC)[:30]) AS flat FROM known GROUP BY ALL
),
errors AS (
    SELECT *, (intercept + slope * t) * weekday_index[isodow(ds)] * month_index[month(ds)] - y AS e
    FROM all_days JOIN {{index_models}} USING (sku, region) JOIN naive USING (sku, region)
    WHERE ds > '2023-06-30'
)
SELECT sku, region, n_days AS n_train, count(*) AS n_test, avg(abs(e)) AS mae,
       sqrt(avg(e * e)) AS rmse, avg(e) AS bias, avg(abs(flat - y)) AS naive_mae
FROM errors
GROUP BY ALL
