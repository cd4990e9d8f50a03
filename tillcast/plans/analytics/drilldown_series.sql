SELECT *, CASE WHEN count(*) OVER week = 7 THEN avg(units) OVER week END AS ma_7
FROM (SELECT dimension, member, sale_date, coalesce(sum(units_sold), 0)::BIGINT AS units
      FROM {{member_sales}}
      WHERE sale_date IS NOT NULL
      GROUP BY ALL)
WINDOW week AS (PARTITION BY dimension, member ORDER BY sale_date ROWS 6 PRECEDING)
