WITH RECURSIVE nodes AS (FROM model_trees LEFT JOIN {{input_names}} USING (feature)),
walk AS (
    SELECT row_id, units_sold, inputs,
           unnest((SELECT list(node_id) FROM nodes WHERE node_depth = 0)) AS node_id
    FROM {{held_out_inputs}}
    UNION ALL
    SELECT row_id, units_sold, inputs, if(inputs[place] < threshold, yes_id, no_id)
    FROM walk JOIN nodes USING (node_id)
    WHERE feature IS NOT NULL
)
SELECT row_id, units_sold AS actual, sum(leaf_value) AS predicted, predicted - actual AS residual
FROM walk JOIN nodes USING (node_id)
GROUP BY row_id, units_sold
