-- sheet
SELECT b.batch_id, s.source, b.clinic_id,
       EXISTS (SELECT 1 FROM upload_log u WHERE u.batch_id = b.batch_id AND u.source = s.source) AS announced
FROM (SELECT batch_id, min(clinic_id) AS clinic_id FROM upload_log GROUP BY batch_id) b,
     (VALUES ('CL'), ('AK'), ('TF'), ('TO')) s(source)
WHERE NOT EXISTS (SELECT 1 FROM sheet_rows r WHERE r.batch_id = b.batch_id AND r.source = s.source)
