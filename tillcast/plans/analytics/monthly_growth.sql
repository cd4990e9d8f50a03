SELECT *, 100 * (units / nullif(lag(units) OVER (ORDER BY month_start), 0) - 1) AS growth_pct,
       if(growth_pct > 0, 'up', 'down') AS direction
FROM (SELECT date_trunc('month', sale_date)::DATE AS month_start,
             coalesce(sum(units_sold), 0)::BIGINT AS units
      FROM sales_facts
      WHERE sale_date IS NOT NULL
      GROUP BY month_start)
