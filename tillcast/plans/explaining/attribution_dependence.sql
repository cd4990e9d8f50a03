WITH leading_inputs AS MATERIALIZED (
    FROM {{tree_attributions}} JOIN {{input_names}} USING (feature) WHERE place <= 6
)
SELECT a.feature, b.feature AS other_feature, a.feature_value, b.feature_value AS other_value,
       count(*) AS n_rows, avg(a.contribution) AS mean_contribution
FROM leading_inputs a JOIN leading_inputs b ON a.row_id = b.row_id AND a.place < b.place
GROUP BY ALL
