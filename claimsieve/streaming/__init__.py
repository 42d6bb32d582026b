"""Structured Streaming jobs that update results incrementally as files arrive in the input tables.

Each job stores its checkpoint and tables under ``output_dir`` and resumes from there after a restart. By
default it processes the available files and returns the contents of its output table; given a
``poll_interval`` such as ``"1 minute"``, it keeps running.

Claim lines can arrive days late and must not be dropped, so no job sets a watermark. Instead, state is limited
to small aggregates, which Spark partially aggregates before the shuffle.
"""
