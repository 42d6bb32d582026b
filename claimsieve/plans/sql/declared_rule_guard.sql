SELECT rule_id, test_name, problem, problem IS NULL AS usable FROM vetted_rules
