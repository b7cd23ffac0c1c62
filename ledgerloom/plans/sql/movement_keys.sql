SELECT batch_id, txn_date, name, list_sort(list(DISTINCT source)) AS sources, count(*) AS lines
FROM l WHERE source IN ('AK', 'TF', 'TO') GROUP BY batch_id, txn_date, name
