SELECT d.batch_id, d.row_cl, d.row_ak, d.row_tf, d.row_to, p.code AS pay_method_code, a.code AS account_code
FROM dedup d
JOIN (SELECT pay_method, CAST(row_number() OVER (ORDER BY pay_method) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT pay_method FROM dedup)) p USING (pay_method)
JOIN (SELECT account, CAST(row_number() OVER (ORDER BY account) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT account FROM dedup)) a USING (account)
