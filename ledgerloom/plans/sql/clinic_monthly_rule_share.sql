SELECT clinic_code, month, rule_id, rows, rows / sum(rows) OVER (PARTITION BY clinic_code, month) AS share
FROM (
  SELECT k.clinic_code, CAST(date_trunc('month', a.txn_date) AS DATE) AS month, a.rule_id, count(*) AS rows
  FROM labelled a
  JOIN (SELECT batch_id, min(clinic_id) AS clinic_id FROM ledger_lines GROUP BY batch_id) b USING (batch_id)
  JOIN clinics k ON k.clinic_id = b.clinic_id
  GROUP BY ALL)
