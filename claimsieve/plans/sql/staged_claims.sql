SELECT * FROM claim_lines WHERE health_plan = 'TessmirNM'
