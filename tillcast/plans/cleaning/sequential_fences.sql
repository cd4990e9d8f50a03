-- The five fences of the enclosing query's `fenced`, each set on the rows that are left.
WITH RECURSIVE measured AS (
    SELECT [price_unit, promotion_flag, delivery_days, stock_available, units_sold] AS measures
    FROM fenced
), survivors AS (
    SELECT 1 AS step_no, measures FROM measured
    UNION ALL
    SELECT step_no + 1, measures
    FROM (SELECT *, measures[step_no] AS x, quantile_cont(x, [0.25, 0.75]) OVER () AS q
          FROM survivors
          WHERE step_no <= 5)
    WHERE x IS NULL OR x BETWEEN q[1] - 3 * (q[2] - q[1]) AND q[2] + 3 * (q[2] - q[1])
)
SELECT ['price_unit', 'promotion_flag', 'delivery_days', 'stock_available', 'units_sold'][step_no]
           AS measure,
       step_no,
       count(*) AS rows_in,
       quantile_cont(measures[step_no], 0.25) AS q1,
       quantile_cont(measures[step_no], 0.75) AS q3,
       q1 - 3 * (q3 - q1) AS lower_fence,
       q3 + 3 * (q3 - q1) AS upper_fence,
       rows_in - coalesce(lead(rows_in) OVER (ORDER BY step_no), 0) AS rows_dropped
FROM survivors
GROUP BY step_no
QUALIFY step_no <= 5
