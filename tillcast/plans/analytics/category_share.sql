SELECT category, coalesce(sum(units_sold), 0)::BIGINT AS units,
       100 * units / nullif(sum(units) OVER (), 0) AS share_pct
FROM sales_facts
WHERE category IS NOT NULL
GROUP BY category
