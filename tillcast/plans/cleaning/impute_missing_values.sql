WITH unfilled AS (
    SELECT *, (12 - list_count([sku, brand, segment, category, channel, region, pack_type])
                  - list_count([price_unit, promotion_flag, delivery_days, stock_available,
                                units_sold]))::INT AS n_filled
    FROM {{priced_sales}}
)
FROM {{filled_rows}}
