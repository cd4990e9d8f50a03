WITH topics(topic, keywords, recommendation) AS (VALUES
    ('price', 'price', 'Price optimization is crucial for sales performance'),
    ('lag', 'lag', 'Historical sales patterns significantly influence future sales'),
    ('promotion', 'promotion', 'Promotional activities have strong impact on sales'),
    ('season', 'month|quarter|season', 'Seasonal patterns are important for sales forecasting')
), ranked AS (
    SELECT category, feature, row_number() OVER (
               PARTITION BY category ORDER BY round(avg(abs(contribution)), 9) DESC, feature
           ) AS rank_no
    FROM {{tree_attributions}} JOIN sales_facts USING (row_id)
    WHERE category IS NOT NULL
    GROUP BY category, feature
)
SELECT category, topic, recommendation, list(feature ORDER BY rank_no) AS drivers
FROM ranked JOIN topics ON regexp_matches(lower(feature), keywords)
WHERE rank_no <= 10
GROUP BY ALL
