SELECT rule_id, target FROM codes
