"""Table schemas, input readers and output table storage."""
