-- sheet
WITH w AS (SELECT source, max(len(cells)) AS width, count(*) AS rows FROM cur GROUP BY source),
pos AS (SELECT source, rows, unnest(range(0, width)) AS position FROM w)
SELECT p.source, CAST(p.position AS INTEGER) AS position,
       count(c.cells[p.position + 1]) AS filled, p.rows - count(c.cells[p.position + 1]) AS empty
FROM pos p JOIN cur c USING (source)
GROUP BY p.source, p.position, p.rows
