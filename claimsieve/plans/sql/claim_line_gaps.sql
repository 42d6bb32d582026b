SELECT * FROM batch_gaps
