WITH unfilled AS (FROM sales_facts), checked AS {{filled_rows}}, fenced AS (FROM checked)
SELECT * EXCLUDE outlier_in,
       if(sale_date <= '2023-06-30', 'train', 'test') AS split,
       sale_date BETWEEN '2023-03-31' AND '2023-06-30' AS in_validation
FROM {{breached_rows}}
WHERE outlier_in IS NULL AND sale_date BETWEEN '2022-01-01' AND '2024-12-31'
