SELECT count(price_unit * units_sold) AS n_pairs,
       nullif(corr(price_unit, units_sold), 'NaN') AS correlation,
       if(abs(correlation) > 0.5, 'Strong', 'Moderate') AS strength,
       avg(price_unit) AS avg_price,
       avg(units_sold) FILTER (price_unit > mean) AS high_price_units,
       avg(units_sold) FILTER (price_unit <= mean) AS low_price_units
FROM (SELECT *, avg(price_unit) OVER () AS mean FROM {{priced_sales}})
