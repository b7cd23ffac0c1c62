-- sheet
WITH t AS (
  SELECT batch_id, upload_id, row_no, cells[3] AS name, cells[10] AS total,
         regexp_replace(cells[1], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d
  FROM dat WHERE source = 'TO' AND width = 10
),
p AS (
  SELECT *, coalesce(
      CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END) AS dt
  FROM t
),
f AS (
  SELECT *, last_value(dt IGNORE NULLS) OVER (PARTITION BY upload_id ORDER BY row_no
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS txn_date
  FROM p
)
SELECT batch_id, row_no, txn_date, name,
       CASE WHEN regexp_matches(trim(total), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(total) AS DECIMAL(18,2)) END AS amount
FROM f WHERE name IS NOT NULL AND total IS NOT NULL
