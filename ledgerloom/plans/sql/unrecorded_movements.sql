SELECT m.batch_id, m.source, m.row_no, m.txn_date, m.name, m.amount,
       EXISTS (SELECT 1 FROM l x WHERE x.source = 'CL' AND x.batch_id = m.batch_id AND x.name = m.name
               AND (x.txn_date IS NULL OR m.txn_date IS NULL OR x.txn_date <> m.txn_date)) AS closed_elsewhere
FROM l m
WHERE m.source <> 'CL'
  AND NOT EXISTS (SELECT 1 FROM l c WHERE c.source = 'CL' AND c.amount > 0 AND c.batch_id = m.batch_id
                  AND c.name = m.name AND c.txn_date IS NOT DISTINCT FROM m.txn_date)
