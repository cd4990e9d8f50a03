WITH modelled AS (FROM sales_facts WHERE sale_date BETWEEN '2022-01-01' AND '2024-12-31'),
     training AS (FROM modelled WHERE sale_date <= '2023-03-30')
SELECT row_id,
       CASE WHEN sale_date <= '2023-03-30' THEN 'train'
            WHEN sale_date <= '2023-06-30' THEN 'validation' ELSE 'test' END AS split,
       [sku_encoded, brand_encoded, segment_encoded, category_encoded, channel_encoded,
        region_encoded, pack_type_encoded]::DOUBLE[] || inputs AS features,
       units_sold::DOUBLE AS target
FROM {{numeric_inputs}} JOIN {{label_codes}} USING (row_id)
WHERE units_sold IS NOT NULL
