SELECT batch_id, rule_id, count(*) AS rows, CAST(sum(amt_cl) AS DECIMAL(28,2)) AS billed,
       CAST(sum(total_moved) AS DECIMAL(28,2)) AS moved
FROM labelled GROUP BY batch_id, rule_id
