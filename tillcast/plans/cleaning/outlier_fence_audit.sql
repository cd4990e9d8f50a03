WITH fenced AS {{priced_sales}}
FROM {{sequential_fences}}
