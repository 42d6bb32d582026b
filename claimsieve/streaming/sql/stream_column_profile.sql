SELECT * FROM profiles WHERE total_count > 0
