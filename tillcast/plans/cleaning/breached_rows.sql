-- The enclosing query's `checked`, with the first measure outside the fences of its `fenced`.
WITH fences AS (SELECT list(fence ORDER BY step_no) AS steps FROM {{sequential_fences}} fence)
SELECT checked.*,
       list_filter(steps, lambda step:
           [price_unit, promotion_flag, delivery_days, stock_available, units_sold][step.step_no]
           NOT BETWEEN step.lower_fence AND step.upper_fence)[1].measure AS outlier_in
FROM checked, fences
