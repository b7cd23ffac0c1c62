-- sheet
SELECT a.batch_id, a.source, a.landed, coalesce(c.current, 0) AS current, coalesce(d.data, 0) AS data, a.uploads
FROM (SELECT batch_id, source, count(*) AS landed, count(DISTINCT upload_id) AS uploads FROM sheet_rows GROUP BY ALL) a
LEFT JOIN (SELECT batch_id, source, count(*) AS current FROM cur GROUP BY ALL) c USING (batch_id, source)
LEFT JOIN (SELECT batch_id, source, count(*) AS data FROM dat GROUP BY ALL) d USING (batch_id, source)
