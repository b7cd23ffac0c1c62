SELECT batch_id, rule_id, row_cl, row_ak, row_tf, row_to FROM labelled
