-- sheet
SELECT batch_id, source, 'head' AS part, row_no, cells FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY row_no) AS r FROM dat) WHERE r <= 5
UNION ALL
SELECT batch_id, source, 'tail' AS part, row_no, cells FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY row_no DESC) AS r FROM dat) WHERE r <= 5
