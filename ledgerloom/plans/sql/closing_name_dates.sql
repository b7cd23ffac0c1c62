SELECT batch_id, name, min(txn_date) AS first_date, max(txn_date) AS last_date,
       bool_or(txn_date IS NULL) AS has_null_date, count(*) AS closings
FROM l WHERE source = 'CL' GROUP BY batch_id, name
