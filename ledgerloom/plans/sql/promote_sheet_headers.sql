-- sheet
WITH h AS (
  SELECT c.batch_id, c.source, c.upload_id, c.cells, s.width FROM cur c JOIN shape s USING (upload_id)
  WHERE c.row_no = 1 AND c.source IN ('CL', 'AK')
),
cols AS (
  SELECT batch_id, source, upload_id, i AS position,
         coalesce(cells[i + 1], 'Unnamed: ' || i) AS base
  FROM (SELECT *, unnest(range(0, width)) AS i FROM h)
),
numbered AS (
  SELECT *, count(*) OVER (PARTITION BY upload_id, base ORDER BY position
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS k
  FROM cols
)
SELECT batch_id, source, CAST(position AS INTEGER) AS position,
       CASE WHEN k > 0 THEN base || '.' || k ELSE base END AS column_name
FROM numbered
