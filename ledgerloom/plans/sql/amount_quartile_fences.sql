SELECT source, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM (SELECT source, quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q3
      FROM (SELECT DISTINCT ON (batch_id, source, row_no) * FROM ledger_lines)
      WHERE amount IS NOT NULL GROUP BY source)
