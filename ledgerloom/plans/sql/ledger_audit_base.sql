-- Shared definitions for the ledger reference queries (DuckDB dialect).
-- l: ledger lines once each, names upper-cased and stripped (a missing name reads NAN),
-- missing amounts 0. keys: distinct (batch, date, name). fan: one row per way of picking
-- a row, or none, from every source of a key. labelled: rule ids. dedup: business
-- duplicates collapsed.
WITH l AS (
  SELECT DISTINCT ON (batch_id, source, row_no)
         batch_id, clinic_id, source, row_no, txn_date,
         regexp_replace(upper(coalesce(name, 'nan')),
           '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS name,
         name AS name_raw,
         CAST(coalesce(amount, 0) AS DECIMAL(18,2)) AS amount, pay_method, account
  FROM ledger_lines
),
keys AS (SELECT DISTINCT batch_id, txn_date, name FROM l),
fan AS (
  SELECT k.batch_id, k.txn_date, k.name,
         c.row_no AS row_cl, coalesce(c.amount, 0) AS amt_cl, c.pay_method AS pm_raw, c.account AS acc_raw,
         a.row_no AS row_ak, coalesce(a.amount, 0) AS amt_ak,
         t.row_no AS row_tf, coalesce(t.amount, 0) AS amt_tf,
         o.row_no AS row_to, coalesce(o.amount, 0) AS amt_to
  FROM keys k
  LEFT JOIN l c ON c.source = 'CL' AND c.batch_id = k.batch_id AND c.name = k.name AND c.txn_date IS NOT DISTINCT FROM k.txn_date
  LEFT JOIN l a ON a.source = 'AK' AND a.batch_id = k.batch_id AND a.name = k.name AND a.txn_date IS NOT DISTINCT FROM k.txn_date
  LEFT JOIN l t ON t.source = 'TF' AND t.batch_id = k.batch_id AND t.name = k.name AND t.txn_date IS NOT DISTINCT FROM k.txn_date
  LEFT JOIN l o ON o.source = 'TO' AND o.batch_id = k.batch_id AND o.name = k.name AND o.txn_date IS NOT DISTINCT FROM k.txn_date
),
fan2 AS (
  SELECT *,
         CAST(amt_ak + amt_tf + amt_to AS DECIMAL(18,2)) AS total_moved,
         CAST(amt_cl - (amt_ak + amt_tf + amt_to) AS DECIMAL(18,2)) AS difference,
         CAST((amt_ak > 0)::INT + (amt_tf > 0)::INT + (amt_to > 0)::INT AS INTEGER) AS n_channels,
         CASE WHEN row_cl IS NOT NULL THEN regexp_replace(upper(pm_raw),
           '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') END AS pm_norm,
         CASE WHEN row_cl IS NOT NULL THEN regexp_replace(upper(coalesce(acc_raw, 'nan')),
           '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') END AS account
  FROM fan
),
audit AS (
  SELECT batch_id, txn_date, name,
         CASE WHEN pm_norm IS NULL OR pm_norm IN ('', 'NAN', 'NONE', 'NULL') THEN
              CASE WHEN amt_tf > 0 THEN 'TRANSFER' WHEN amt_to > 0 THEN 'TO' WHEN amt_ak > 0 THEN 'TUNAI' ELSE '' END
              ELSE pm_norm END AS pay_method,
         account, amt_cl, amt_ak, amt_tf, amt_to, total_moved, difference, n_channels,
         row_cl, row_ak, row_tf, row_to,
         EXISTS (SELECT 1 FROM l x WHERE x.source = 'CL' AND x.batch_id = f.batch_id AND x.name = f.name
                 AND (x.txn_date IS NULL OR f.txn_date IS NULL OR x.txn_date <> f.txn_date)) AS ecl,
         EXISTS (SELECT 1 FROM l x WHERE x.source <> 'CL' AND x.batch_id = f.batch_id AND x.name = f.name
                 AND (x.txn_date IS NULL OR f.txn_date IS NULL OR x.txn_date <> f.txn_date)) AS emv
  FROM fan2 f
),
labelled AS (
  SELECT *,
    CAST(CASE
      WHEN amt_cl <= 0 AND ecl THEN 1
      WHEN amt_cl <= 0 AND amt_tf > 0 THEN 2
      WHEN amt_cl <= 0 AND amt_to > 0 THEN 3
      WHEN amt_cl <= 0 AND amt_ak > 0 THEN 4
      WHEN amt_cl <= 0 THEN 5
      WHEN n_channels = 0 AND emv THEN 6
      WHEN n_channels = 0 THEN 7
      WHEN n_channels = 1 AND difference = 0 AND (contains(pay_method, 'TRANS') OR contains(pay_method, 'TF')) AND amt_tf <= 0 THEN 8
      WHEN n_channels = 1 AND difference = 0 AND contains(pay_method, 'TO') AND amt_to <= 0 THEN 9
      WHEN n_channels = 1 AND difference = 0 AND (contains(pay_method, 'TUNAI') OR contains(pay_method, 'CASH')) AND amt_ak <= 0 THEN 10
      WHEN n_channels > 1 AND difference = 0 THEN 11
      WHEN n_channels > 1 AND difference < 0 THEN 12
      WHEN n_channels > 1 AND difference > 0 THEN 13
      WHEN difference > 0 THEN 14
      WHEN difference < 0 THEN 15
      ELSE 16 END AS INTEGER) AS rule_id
  FROM audit
),
codes AS (
  SELECT rule_id, CAST(row_number() OVER (ORDER BY first_pos) - 1 AS INTEGER) AS target
  FROM (SELECT rule_id, min(pos) AS first_pos
        FROM (SELECT rule_id, row_number() OVER (ORDER BY batch_id NULLS FIRST, txn_date NULLS FIRST,
                     name NULLS FIRST, row_cl NULLS FIRST, row_ak NULLS FIRST, row_tf NULLS FIRST,
                     row_to NULLS FIRST) AS pos
              FROM labelled)
        GROUP BY rule_id)
),
filled AS (
  SELECT * REPLACE (
           CASE WHEN pay_method IS NULL OR pay_method IN ('', 'NAN', 'NONE', 'nan', 'None')
                THEN 'TIDAK DIKETAHUI' ELSE pay_method END AS pay_method,
           coalesce(account, 'TIDAK DIKETAHUI') AS account)
  FROM labelled
),
dd AS (
  SELECT *,
    count(*) OVER (PARTITION BY batch_id, txn_date, name, pay_method, account, amt_cl, amt_ak, amt_tf,
                   amt_to, total_moved, difference, n_channels, rule_id) AS copies,
    row_number() OVER (PARTITION BY batch_id, txn_date, name, pay_method, account, amt_cl, amt_ak, amt_tf,
                   amt_to, total_moved, difference, n_channels, rule_id
                   ORDER BY row_cl NULLS FIRST, row_ak NULLS FIRST, row_tf NULLS FIRST, row_to NULLS FIRST) AS rn
  FROM filled
),
dedup AS (
  SELECT d.batch_id, d.txn_date, d.name, d.pay_method, d.account, d.amt_cl, d.amt_ak, d.amt_tf, d.amt_to,
         d.total_moved, d.difference, d.n_channels, d.row_cl, d.row_ak, d.row_tf, d.row_to, d.rule_id,
         d.copies, c.target
  FROM dd d JOIN codes c USING (rule_id)
  WHERE d.rn = 1
)
