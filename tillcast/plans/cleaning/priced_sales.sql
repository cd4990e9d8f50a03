-- The sales with non-finite prices as null, and a price of -0 as 0.
SELECT * REPLACE (CASE WHEN isfinite(price_unit) THEN price_unit + 0 END AS price_unit)
FROM sales_facts
