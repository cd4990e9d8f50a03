SELECT feature, count(*) AS n_rows, min(contribution) AS min_value,
       quantile_cont(contribution, 0.25) AS q1, quantile_cont(contribution, 0.5) AS q2,
       quantile_cont(contribution, 0.75) AS q3, max(contribution) AS max_value
FROM {{tree_attributions}}
GROUP BY feature
