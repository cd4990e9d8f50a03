WITH reported AS {{merge_weekly_batches}}
SELECT n_rows, total_units::BIGINT AS total_units, total_revenue, promotions::BIGINT AS promotions,
       avg_price, n_skus, latest_date, growth_pct
FROM {{headline_figures}}
