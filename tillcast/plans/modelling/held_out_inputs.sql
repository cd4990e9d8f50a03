WITH modelled AS (FROM sales_facts WHERE sale_date BETWEEN '2023-07-01' AND '2024-12-31')
FROM {{numeric_inputs}}
