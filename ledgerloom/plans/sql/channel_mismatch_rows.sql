SELECT batch_id, row_cl, row_ak, row_tf, row_to, rule_id,
       CASE rule_id WHEN 8 THEN 'TF' WHEN 9 THEN 'TO' ELSE 'TUNAI' END AS claimed,
       pay_method, amt_ak, amt_tf, amt_to
FROM labelled WHERE rule_id IN (8, 9, 10)
