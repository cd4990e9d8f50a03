-- Line, indices and residual deviation of each series in the enclosing query's `known` days.
WITH lines AS (
    SELECT sku, region, count(*) AS n_days, if(n_days > 1, regr_slope(y, t), 0) AS slope,
           if(n_days > 1, regr_intercept(y, t), avg(y)) AS intercept
    FROM known
    GROUP BY sku, region
), ratios AS (
    SELECT sku, region, n_days, slope, intercept,
           list({ds: ds,
                 ratio: if(intercept + slope * t > 1e-6, y / (intercept + slope * t), NULL)})
               AS days
    FROM known JOIN lines USING (sku, region)
    GROUP BY ALL
), models AS (
    SELECT * EXCLUDE days,
           [coalesce(list_avg([d.ratio FOR d IN days IF isodow(d.ds) = n]), 1)
            FOR n IN range(1, 8)] AS weekday_index,
           [coalesce(list_avg([d.ratio FOR d IN days IF month(d.ds) = n]), 1)
            FOR n IN range(1, 13)] AS month_index
    FROM ratios
)
SELECT sku, region, n_days, slope, intercept, weekday_index, month_index,
       stddev_samp(y - (intercept + slope * t) * weekday_index[isodow(ds)] * month_index[month(ds)])
           AS residual_std
FROM known JOIN models USING (sku, region)
GROUP BY ALL
