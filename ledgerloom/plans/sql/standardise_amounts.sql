SELECT d.batch_id, d.row_cl, d.row_ak, d.row_tf, d.row_to,
  (CAST(d.amt_cl AS DOUBLE) - s.m1) / s.s1 AS amt_cl_scaled,
  (CAST(d.amt_ak AS DOUBLE) - s.m2) / s.s2 AS amt_ak_scaled,
  (CAST(d.amt_tf AS DOUBLE) - s.m3) / s.s3 AS amt_tf_scaled,
  (CAST(d.amt_to AS DOUBLE) - s.m4) / s.s4 AS amt_to_scaled,
  (CAST(d.total_moved AS DOUBLE) - s.m5) / s.s5 AS total_moved_scaled,
  (CAST(d.difference AS DOUBLE) - s.m6) / s.s6 AS difference_scaled
FROM dedup d, (SELECT
  avg(CAST(amt_cl AS DOUBLE)) m1, coalesce(nullif(stddev_pop(CAST(amt_cl AS DOUBLE)), 0), 1) s1,
  avg(CAST(amt_ak AS DOUBLE)) m2, coalesce(nullif(stddev_pop(CAST(amt_ak AS DOUBLE)), 0), 1) s2,
  avg(CAST(amt_tf AS DOUBLE)) m3, coalesce(nullif(stddev_pop(CAST(amt_tf AS DOUBLE)), 0), 1) s3,
  avg(CAST(amt_to AS DOUBLE)) m4, coalesce(nullif(stddev_pop(CAST(amt_to AS DOUBLE)), 0), 1) s4,
  avg(CAST(total_moved AS DOUBLE)) m5, coalesce(nullif(stddev_pop(CAST(total_moved AS DOUBLE)), 0), 1) s5,
  avg(CAST(difference AS DOUBLE)) m6, coalesce(nullif(stddev_pop(CAST(difference AS DOUBLE)), 0), 1) s6
  FROM dedup) s
