WITH winners AS {{winning_entries}}
SELECT *, 'kept' AS origin FROM sales_facts ANTI JOIN winners USING (row_id)
UNION ALL BY NAME
SELECT *, if(row_id IN (SELECT row_id FROM sales_facts), 'updated', 'inserted') AS origin
FROM winners
