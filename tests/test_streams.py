"""Streaming results must converge to batch results regardless of how rows arrive or when the query is stopped."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from claimsieve.catalog import JOBS
from tests.support import add_file, to_multiset, line, write_tables

STREAMED_TABLES = {
    "stream_worklist": "worklist",
    "stream_claim_files": "claim_file_lines",
}


def test_polling_job_ingests_new_files_until_stopped(spark, tmp_path):
    data_dir = write_tables(tmp_path, claim_lines=[line()])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_batch_deliveries"], spark, data_dir, poll_interval="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            # Write to a staging directory, then rename, so the query never reads a partial file.
            add_file(tmp_path / "incoming", "claim_lines", [line(), line()])
            (staged_file,) = (tmp_path / "incoming").glob("*/*")
            staged_file.rename(tmp_path / "claim_lines.parquet" / "late.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
        assert to_multiset(future.result().select("line_count")) == {(3,): 1}
