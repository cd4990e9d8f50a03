SELECT month(sale_date)::INT AS month, strftime(sale_date, '%b') AS month_name,
       avg(units_sold) AS avg_units,
       row_number() OVER (ORDER BY avg_units DESC, month) = 1 AS is_peak,
       row_number() OVER (ORDER BY avg_units, month) = 1 AS is_low
FROM sales_facts
WHERE sale_date IS NOT NULL AND units_sold IS NOT NULL
GROUP BY month, month_name
