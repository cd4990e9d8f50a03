SELECT dimension, member, count(*)::INT AS n_days, max(sale_date) AS last_date,
       avg(units) AS projected_units
FROM (FROM {{drilldown_series}}
      QUALIFY row_number() OVER (PARTITION BY dimension, member ORDER BY sale_date DESC) <= 30)
GROUP BY ALL
