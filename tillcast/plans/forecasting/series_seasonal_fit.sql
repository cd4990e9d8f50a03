WITH known AS (FROM {{series_days}} WHERE ds <= '2023-06-30')
FROM {{index_models}}
