-- sheet
WITH hdr AS (
  SELECT upload_id, cells AS h FROM cur WHERE source = 'CL' AND row_no = 1
),
t AS (
  SELECT d.batch_id, d.upload_id, d.row_no,
         d.cells[list_position(h.h, 'Tanggal')] AS dtxt,
         d.cells[list_position(h.h, 'Nama Pasien')] AS nm,
         d.cells[list_position(h.h, 'Jenis/Cara Bayar')] AS pm,
         d.cells[list_position(h.h, 'Akun Closing')] AS acc,
         d.cells[7] AS amt
  FROM dat d JOIN hdr h USING (upload_id) WHERE d.source = 'CL'
),
p AS (
  SELECT *, coalesce(
      CASE WHEN regexp_matches(trim(dtxt), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN CAST(try_strptime(substr(trim(dtxt), 1, 10), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_matches(trim(dtxt), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim(dtxt), '%m/%d/%Y') AS DATE) END) AS dt
  FROM t
),
f AS (
  SELECT batch_id, row_no,
    last_value(dt IGNORE NULLS) OVER w AS txn_date,
    last_value(nm IGNORE NULLS) OVER w AS nm,
    last_value(pm IGNORE NULLS) OVER w AS pay_method,
    last_value(acc IGNORE NULLS) OVER w AS account,
    last_value(amt IGNORE NULLS) OVER w AS amt
  FROM p
  WINDOW w AS (PARTITION BY upload_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
n AS (
  SELECT *, CASE WHEN regexp_matches(nm, '(?i)^by\.[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') THEN nm
                 ELSE regexp_replace(nm, '(?i)^(ny\.|an\.|tn\.|nn\.)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*', '') END AS name
  FROM f
)
SELECT batch_id, row_no, txn_date, name, pay_method, account,
       CASE WHEN regexp_matches(trim(amt), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(amt) AS DECIMAL(18,2)) END AS amount
FROM n
WHERE account IS DISTINCT FROM '2. Piutang BPJS' AND account IS DISTINCT FROM 'PIUTANG OBAT & BHP'
  AND name IS DISTINCT FROM 'x' AND NOT coalesce(contains(pay_method, 'Penjualan Apotek'), false)
