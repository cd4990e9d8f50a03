SELECT dimension, member, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM {{member_sales}}
GROUP BY ALL
