SELECT sku, (row_number() OVER (ORDER BY units DESC, sku))::INT AS rank_no, units
FROM {{product_volumes}}
QUALIFY rank_no <= 3
