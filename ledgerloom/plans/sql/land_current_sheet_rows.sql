-- sheet
SELECT batch_id, upload_id, clinic_id, source, path, sheet, row_no, cells, landed_at FROM cur
