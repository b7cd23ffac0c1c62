-- sheet
SELECT * FROM (
  SELECT DISTINCT c.batch_id, c.source, c.upload_id, c.sheet, CAST(s.width AS INTEGER) AS width,
         CASE c.source WHEN 'TO' THEN 10 ELSE 11 END AS expected
  FROM cur c JOIN shape s USING (upload_id) WHERE c.source IN ('TO', 'TF'))
WHERE width <> expected
