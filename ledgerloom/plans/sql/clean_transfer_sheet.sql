-- sheet
WITH t AS (
  SELECT batch_id, upload_id, row_no, cells,
         regexp_replace(cells[2], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d
  FROM dat WHERE source = 'TF' AND width = 11
),
p AS (
  SELECT *, coalesce(
      CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END) AS dt,
    (SELECT sum(coalesce(CASE WHEN regexp_matches(trim(x), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(x) AS DECIMAL(30,2)) END, 0))
     FROM unnest(cells[4:10]) AS u(x)) AS s
  FROM t
)
SELECT batch_id, row_no,
       last_value(dt IGNORE NULLS) OVER (PARTITION BY upload_id ORDER BY row_no
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS txn_date,
       cells[3] AS name, CAST(trunc(coalesce(s, 0)) AS DECIMAL(18,2)) AS amount
FROM p
