SELECT row_id, feature, feature_value,
       weight * (feature_value - avg(feature_value) OVER (PARTITION BY feature)) AS contribution
FROM {{held_out_values}} JOIN linear_weights USING (feature)
