"""Batch jobs and reports. Each takes a SparkSession and the source of the input tables, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Input tables are never modified.
"""
