SELECT batch_date, count(*) AS received, count(*) - count(DISTINCT entry_id) AS repeats,
       count(DISTINCT entry_id) FILTER (invalid) AS rejected,
       count(DISTINCT entry_id) FILTER (NOT invalid) AS accepted,
       count(DISTINCT entry_id) FILTER (NOT invalid AND batch_date - sale_date > 7) AS late
FROM (SELECT *, row_id IS NULL OR sale_date IS NULL OR sale_date > batch_date AS invalid
      FROM weekly_batches)
GROUP BY batch_date
