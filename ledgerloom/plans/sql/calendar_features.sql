SELECT txn_date, CAST(day(txn_date) AS INTEGER) AS day_of_month,
       CAST(isodow(txn_date) - 1 AS INTEGER) AS day_of_week,
       CAST(coalesce(isodow(txn_date) >= 6, false) AS INTEGER) AS is_weekend
FROM (SELECT DISTINCT txn_date FROM ledger_lines)
