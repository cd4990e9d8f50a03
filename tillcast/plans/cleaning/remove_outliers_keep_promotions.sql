WITH checked AS {{priced_sales}},
     fenced AS (SELECT * REPLACE (NULL::INT AS promotion_flag) FROM checked)
SELECT * EXCLUDE outlier_in FROM {{breached_rows}} WHERE outlier_in IS NULL
