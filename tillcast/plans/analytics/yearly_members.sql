-- Units per year and month, region or category of the enclosing query's `described` rows.
SELECT year, dimension, member, place, coalesce(sum(units_sold), 0) AS units
FROM (SELECT year(sale_date)::INT AS year, units_sold,
             unnest(['month', 'region', 'category']) AS dimension,
             unnest([monthname(sale_date), region, category]) AS member,
             unnest([strftime(sale_date, '%m'), region, category]) AS place
      FROM described)
WHERE year IS NOT NULL AND member IS NOT NULL
GROUP BY ALL
