SELECT c.batch_id, c.row_no, c.txn_date, c.name, c.amount,
       EXISTS (SELECT 1 FROM l x WHERE x.source <> 'CL' AND x.batch_id = c.batch_id AND x.name = c.name
               AND (x.txn_date IS NULL OR c.txn_date IS NULL OR x.txn_date <> c.txn_date)) AS paid_elsewhere
FROM l c
WHERE c.source = 'CL' AND c.amount > 0
  AND NOT EXISTS (SELECT 1 FROM l m WHERE m.source <> 'CL' AND m.amount > 0 AND m.batch_id = c.batch_id
                  AND m.name = c.name AND m.txn_date IS NOT DISTINCT FROM c.txn_date)
