SELECT * FROM new_details
