-- The rows of the enclosing query's `unfilled`, with the gaps filled as the sales suggest.
WITH fills AS (
    SELECT map(list(column_name), list(fill_number)) AS numbers,
           map(list(column_name), list(fill_text)) AS texts
    FROM {{sales_quality_profile}}
)
SELECT unfilled.* REPLACE (
    coalesce(sku, texts['sku']) AS sku,
    coalesce(brand, texts['brand']) AS brand,
    coalesce(segment, texts['segment']) AS segment,
    coalesce(category, texts['category']) AS category,
    coalesce(channel, texts['channel']) AS channel,
    coalesce(region, texts['region']) AS region,
    coalesce(pack_type, texts['pack_type']) AS pack_type,
    if(isfinite(price_unit), price_unit, numbers['price_unit']) AS price_unit,
    coalesce(promotion_flag, numbers['promotion_flag']) AS promotion_flag,
    coalesce(delivery_days, numbers['delivery_days']) AS delivery_days,
    coalesce(stock_available, numbers['stock_available']) AS stock_available,
    coalesce(units_sold, numbers['units_sold']) AS units_sold
)
FROM unfilled, fills
