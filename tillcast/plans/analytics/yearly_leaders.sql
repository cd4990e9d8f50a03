WITH described AS (FROM sales_facts)
SELECT year, dimension, count(*) AS n_members,
       first(member ORDER BY units DESC, place) AS top_member, max(units)::BIGINT AS top_units,
       first(member ORDER BY units, place) AS low_member, min(units)::BIGINT AS low_units
FROM {{yearly_members}}
GROUP BY ALL
