SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS INTEGER) AS classes,
       CAST(min(n) AS BIGINT) AS smallest, min(n) >= 2 AS stratified
FROM (SELECT target, count(*) AS n FROM dedup GROUP BY target)
