SELECT feature, (row_number() OVER (ORDER BY avg(abs(contribution)) DESC, feature))::INT AS rank_no,
       count(*) AS n_rows, avg(abs(contribution)) AS importance,
       avg(contribution) FILTER (contribution > 1e-9) AS positive_impact,
       avg(contribution) FILTER (contribution < -1e-9) AS negative_impact,
       avg(feature_value) AS mean_value, stddev_samp(feature_value) AS std_value
FROM {{tree_attributions}}
GROUP BY feature
QUALIFY rank_no <= 10
