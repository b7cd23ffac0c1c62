SELECT batch_id, txn_date, name, min(row_no) AS first_row
FROM l WHERE source = 'CL' AND txn_date IS NOT NULL GROUP BY batch_id, txn_date, name
