-- sheet: shared definitions for the raw-sheet reference queries (DuckDB dialect).
-- cur: rows of the current upload of each batch and source, each (upload_id, row_no)
-- once; shape: last row and width per upload; dat: rows inside the layout's data range.
WITH ups AS (
  SELECT batch_id, source, upload_id, max(landed_at) AS la FROM sheet_rows GROUP BY ALL
),
cur_ups AS (
  SELECT batch_id, source, upload_id FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, source ORDER BY la DESC, upload_id DESC) AS rn FROM ups)
  WHERE rn = 1
),
cur AS (
  SELECT DISTINCT ON (s.upload_id, s.row_no) s.*
  FROM sheet_rows s JOIN cur_ups USING (batch_id, source, upload_id)
),
shape AS (SELECT upload_id, max(row_no) AS m, max(len(cells)) AS width FROM cur GROUP BY upload_id),
dat AS (
  SELECT c.*, s.m, s.width FROM cur c JOIN shape s USING (upload_id)
  WHERE (c.source = 'TO' AND c.row_no >= 6) OR (c.source = 'TF' AND c.row_no BETWEEN 5 AND s.m - 2)
     OR (c.source = 'CL' AND c.row_no BETWEEN 2 AND s.m - 10) OR (c.source = 'AK' AND c.row_no >= 2)
)
