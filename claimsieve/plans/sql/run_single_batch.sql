SELECT * FROM summary_rows WHERE health_plan = 'OrvelaVT' AND process_id = 'PRC00000001'
