SELECT * FROM duplicated_keys
