-- One row per test row and input.
FROM (SELECT row_id, unnest(inputs) AS feature_value, unnest(range(1, 15)) AS place
      FROM {{held_out_inputs}})
JOIN {{input_names}} USING (place)
