-- The documents of the enclosing query's `described` rows, at all fourteen grains.
WITH rankings AS (
    SELECT year, dimension,
           replace(replace(dimension, 'month', 'monthly'), 'region', 'regional') AS kind,
           first(member ORDER BY units DESC, place) AS top, trunc(max(units))::BIGINT AS top_units,
           first(member ORDER BY units, place) AS low, trunc(min(units))::BIGINT AS low_units,
           string_agg(format('{}: {:,} units', member, trunc(units)::BIGINT), ', '
                      ORDER BY if(dimension = 'month', 0, units) DESC, place) AS members
    FROM {{yearly_members}}
    GROUP BY year, dimension
)
SELECT if(grain = '', 'overall', grain) AS doc_scope,
       year, month, region, category, brand, sku, sale_date,
       CASE grain
       WHEN '' THEN format(
           'Overall total sales across the full dataset ({}-{}): {:,} units sold across '
           || '{} regions, {} SKUs, and {} categories. Average price per unit: ${}. '
           || 'Total revenue: ${:,}.',
           first_year, last_year, units, n_regions, n_skus, len(categories), price, revenue)
       WHEN 'year' THEN format(
           'Total sales in {} were {:,} units. Average price was ${} per unit, '
           || 'total revenue ${:,}. Promotion-flagged transactions: {:,}.',
           year, units, price, revenue, promo_rows)
       WHEN 'brand' THEN format(
           'Brand {} had total sales of {:,} units at average price ${} per unit. Categories: {}.',
           brand, units, price, coalesce(array_to_string(categories, ', '), ''))
       WHEN 'daily' THEN format('On {}, sales were {} units, avg price ${}, stock {}, {} promos.',
                                sale_date, units, price, stock, promotions)
       WHEN 'sku' THEN format('Product {} sold {} units across {} regions at avg price ${}.',
                              sku, units, n_regions, price)
       WHEN 'region' THEN format('Region {} sold {} units, {} products, avg price ${}.',
                                 region, units, n_skus, price)
       ELSE format('Total sales {} were {:,} units at average price ${} per unit.',
                   concat_ws(' ', 'of ' || category || ' category', 'in region ' || region, 'in',
                             monthname(make_date(year, month, 1)), year), units, price)
       END AS content
FROM {{printed_totals}}
UNION ALL BY NAME
SELECT 'year_' || kind || '_breakdown' AS doc_scope, year,
       if(dimension = 'month',
          format('The month with the highest sales in {0} was {1} with {2:,} units. '
                 || 'The month with the lowest sales in {0} was {3} with {4:,} units.',
                 year, top, top_units, low, low_units),
          format('The top-performing {0} in {1} was {2} with {3:,} units. '
                 || 'The {0} with the most sales in {1} was {2}.', dimension, year, top, top_units))
       || format(' Full {} breakdown for {}: {}.', kind, year, members) AS content
FROM rankings
