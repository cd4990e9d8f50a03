SELECT row_id, (row_number() OVER (ORDER BY md5('42:' || row_id), row_id))::INT AS draw_no,
       * EXCLUDE row_id
FROM sales_facts
WHERE sale_date BETWEEN '2023-07-01' AND '2024-12-31'
QUALIFY draw_no <= 1000
