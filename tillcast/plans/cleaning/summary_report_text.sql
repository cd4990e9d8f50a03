WITH figures AS (
    SELECT coalesce(sum(units_sold), 0) AS units, count(*) AS n_rows,
           round_even(coalesce(sum(units_sold * price_unit::DECIMAL(18, 4)), 0) * 100, 0)::BIGINT
               AS cents
    FROM {{priced_sales}}
)
SELECT unnest([1, 2, 3, 4]) AS line_no,
       unnest(['Sales Report Summary',
               'Total Sales: ' || units || ' units',
               format('Total Revenue: ${:,.2f}', cents / 100),
               'Number of Transactions: ' || n_rows]) AS line_text
FROM figures
