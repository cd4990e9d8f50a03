SELECT row_id, sale_date,
       year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       quarter(sale_date)::INT AS quarter, (isodow(sale_date) - 1)::INT AS day_of_week,
       day(sale_date)::INT AS day_of_month, week(sale_date)::INT AS week_of_year,
       (day_of_week IN (5, 6))::INT AS is_weekend,
       (month(sale_date - 1) != month)::INT AS is_month_start,
       (month(sale_date + 1) != month)::INT AS is_month_end,
       (quarter(sale_date - 1) != quarter)::INT AS is_quarter_start,
       (quarter(sale_date + 1) != quarter)::INT AS is_quarter_end,
       sin(2 * pi() * month / 12) AS sin_month, cos(2 * pi() * month / 12) AS cos_month,
       sin(2 * pi() * day_of_week / 7) AS sin_day_of_week,
       cos(2 * pi() * day_of_week / 7) AS cos_day_of_week
FROM sales_facts
