WITH training AS (FROM sales_facts WHERE sale_date BETWEEN '2022-01-01' AND '2023-06-30')
SELECT * EXCLUDE sku_encoded FROM {{label_codes}}
