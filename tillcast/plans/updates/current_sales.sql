-- History with the weekly drops merged in, cleaned by the rules that history alone gives.
WITH current AS {{merge_weekly_batches}}
SELECT * EXCLUDE (entry_id, outlier_in)
FROM (WITH weekly_batches AS (
          SELECT row_id AS entry_id, NULL AS batch_date, NULL AS sent_at,
                 * EXCLUDE (origin, entry_id)
          FROM current)
      FROM {{stream_clean_batches}})
WHERE outlier_in IS NULL AND sale_date >= '2022-01-01'
