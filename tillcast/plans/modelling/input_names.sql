SELECT unnest(['price_unit', 'promotion_flag', 'delivery_days', 'stock_available', 'year', 'month',
               'quarter', 'day_of_week', 'day_of_month', 'week_of_year',
               'lag_1_sales', 'lag_7_sales', 'lag_14_sales', 'lag_30_sales']) AS feature,
       unnest(range(1, 15)) AS place
