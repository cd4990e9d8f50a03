WITH fenced AS {{impute_missing_values}},
     unfilled AS (SELECT DISTINCT * EXCLUDE (batch_date, sent_at) FROM weekly_batches),
     checked AS {{filled_rows}}
FROM {{breached_rows}}
