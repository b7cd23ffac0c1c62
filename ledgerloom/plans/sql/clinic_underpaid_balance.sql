SELECT k.clinic_code, count(*) AS rows, CAST(sum(d.difference) AS DECIMAL(28,2)) AS shortfall
FROM dedup d
JOIN (SELECT batch_id, min(clinic_id) AS clinic_id FROM ledger_lines GROUP BY batch_id) b USING (batch_id)
JOIN clinics k ON k.clinic_id = b.clinic_id
WHERE d.rule_id IN (13, 14)
GROUP BY k.clinic_code
