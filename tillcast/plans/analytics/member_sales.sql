-- Each sale once per label that it has among category, region and sku.
FROM (SELECT *, unnest(['category', 'region', 'sku']) AS dimension,
             unnest([category, region, sku]) AS member
      FROM sales_facts)
WHERE member IS NOT NULL
