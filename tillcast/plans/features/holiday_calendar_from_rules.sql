WITH days AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE
               AS d
    FROM (SELECT DISTINCT year(sale_date) AS y FROM sales_facts)
), holidays AS (
    FROM holiday_rules JOIN days ON month(d) = month_no
    WHERE if(day_no IS NOT NULL,
             day(d) = day_no,
             isodow(d) - 1 = weekday_no
                 AND if(nth = -1, month(d + 7) != month(d), (day(d) + 6) // 7 = nth))
)
SELECT market, d AS holiday_date, holiday_name FROM holidays
UNION
SELECT market, if(isodow(d) = 6, d - 1, d + 1), holiday_name || ' (observed)'
FROM holidays
WHERE observed AND isodow(d) >= 6
