SELECT k.batch_id, k.txn_date, k.name,
       EXISTS (SELECT 1 FROM l x WHERE x.source = 'CL' AND x.batch_id = k.batch_id AND x.name = k.name
               AND (x.txn_date IS NULL OR k.txn_date IS NULL OR x.txn_date <> k.txn_date)) AS closed_elsewhere,
       EXISTS (SELECT 1 FROM l x WHERE x.source <> 'CL' AND x.batch_id = k.batch_id AND x.name = k.name
               AND (x.txn_date IS NULL OR k.txn_date IS NULL OR x.txn_date <> k.txn_date)) AS paid_elsewhere
FROM keys k
