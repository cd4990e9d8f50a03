WITH reported AS (FROM sales_facts)
SELECT * EXCLUDE n_rows REPLACE (
    total_units::BIGINT AS total_units, promotions::BIGINT AS promotions,
    last_30_units::BIGINT AS last_30_units, prev_30_units::BIGINT AS prev_30_units
)
FROM {{headline_figures}}
