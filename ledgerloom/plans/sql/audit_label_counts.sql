SELECT rule_id, rows, CAST(row_number() OVER (ORDER BY rows DESC, rule_id) AS INTEGER) AS position
FROM (SELECT rule_id, count(*) AS rows FROM labelled GROUP BY rule_id)
