SELECT batch_id, txn_date, name, pay_method, account, amt_cl, amt_ak, amt_tf, amt_to,
       total_moved, difference, n_channels, row_cl, row_ak, row_tf, row_to
FROM audit
