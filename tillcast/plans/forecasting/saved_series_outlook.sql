WITH future AS (
    SELECT *, DATE '2023-06-30' + unnest(range(1, 31))::INT AS ds FROM {{series_seasonal_fit}}
), days AS (
    SELECT sku, region, ds,
           (intercept + slope * (ds - DATE '2022-01-01'))
               * weekday_index[isodow(ds)] * month_index[month(ds)] AS yhat,
           max(yhat) OVER series AS highest, min(yhat) OVER series AS lowest
    FROM future
    WINDOW series AS (PARTITION BY sku, region)
)
SELECT sku, region, sum(yhat) AS total_forecast, avg(yhat) AS daily_average,
       min(ds) FILTER (highest - yhat <= 1e-6) AS peak_day, max(yhat) AS peak_yhat,
       min(ds) FILTER (yhat - lowest <= 1e-6) AS low_day, min(yhat) AS low_yhat,
       if(abs(arg_min(yhat, ds)) > 1e-6,
          (arg_max(yhat, ds) - arg_min(yhat, ds)) / arg_min(yhat, ds) * 100, NULL)
           AS trend_change_pct,
       CASE WHEN round(trend_change_pct, 6) > 5 THEN 'growing'
            WHEN round(trend_change_pct, 6) < -5 THEN 'declining' ELSE 'stable' END AS trend
FROM days
GROUP BY sku, region
