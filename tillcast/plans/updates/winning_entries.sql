SELECT * EXCLUDE (entry_id, batch_date, sent_at), entry_id
FROM weekly_batches
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, entry_id DESC) = 1
