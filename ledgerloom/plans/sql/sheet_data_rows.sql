-- sheet
SELECT batch_id, source, row_no,
       CAST(row_number() OVER (PARTITION BY upload_id ORDER BY row_no) - 1 AS INTEGER) AS data_no, cells
FROM dat
