WITH days AS (
    SELECT sale_date,
           string_agg(DISTINCT holiday_name, '; ' ORDER BY holiday_name)
               FILTER (holiday_date = sale_date) AS holidays,
           (holidays IS NOT NULL)::INT AS is_holiday,
           coalesce(min(holiday_date - sale_date) FILTER (holiday_date >= sale_date), 0) AS ahead,
           coalesce(min(sale_date - holiday_date) FILTER (holiday_date <= sale_date), 0) AS behind
    FROM (SELECT DISTINCT sale_date FROM sales_facts)
    LEFT JOIN holiday_calendar ON year(holiday_date) = year(sale_date)
    GROUP BY sale_date
)
SELECT row_id, sale_date, is_holiday, if(is_holiday = 0, 'No Holiday', holidays) AS holiday_name,
       ahead::INT AS days_to_holiday, behind::INT AS days_after_holiday
FROM sales_facts LEFT JOIN days USING (sale_date)
