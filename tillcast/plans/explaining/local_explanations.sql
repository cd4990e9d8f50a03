SELECT row_id, feature, (row_number() OVER w)::INT AS rank_no, feature_value, contribution,
       base_value, base_value + sum(contribution) OVER w AS running_total
FROM {{tree_attributions}} SEMI JOIN (FROM {{explanation_sample}} WHERE draw_no <= 5) USING (row_id)
WINDOW w AS (PARTITION BY row_id ORDER BY round(abs(contribution), 9) DESC, feature)
