SELECT d.batch_id, d.row_cl, d.row_ak, d.row_tf, d.row_to,
       CAST(NOT coalesce(CAST(d.total_moved AS DOUBLE) BETWEEN f.lo AND f.hi, false) AS INTEGER) AS is_outlier
FROM dedup d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(total_moved AS DOUBLE), 0.25) AS q1,
                   quantile_cont(CAST(total_moved AS DOUBLE), 0.75) AS q3 FROM dedup)) f
