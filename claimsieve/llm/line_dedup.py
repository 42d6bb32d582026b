"""Line-level deduplication: remove later copies of repeated runs of lines, using a suffix array over line ids.

Matching whole runs preserves a short line, such as a closing brace, when it appears among new lines, but removes it
when it is part of a duplicated block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, row_number
from xxhash import xxh3_128_digest

from claimsieve.llm.arrays import lengths_to_row_indices
from claimsieve.llm.frames import DOCUMENT_KEY, select_corpus, map_batches, store
from claimsieve.llm.spans import remove_units
from claimsieve.llm.suffix_array import find_longest_earlier_matches, build_suffix_array
from claimsieve.llm.texts import Texts


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_bytes: int = 20
) -> DataFrame:
    """Remove from ``text`` every run of at least ``min_lines`` lines and ``min_bytes`` bytes that also starts earlier.

    Occurrences are ordered by document id, then position; different texts sharing an id are ordered deterministically.
    Lines are compared exactly, by 128-bit digest; empty lines neither count toward nor break a run. Adds ``n_lines``,
    ``n_removed`` and the maximal ``removed`` line spans. Runs are matched against the original input. Duplicate rows
    count as one document, rows with a null id are left unchanged, and null text becomes an empty string.
    """
    tokens = _find_repeated_lines(select_corpus(docs))
    matches = find_longest_earlier_matches(build_suffix_array(tokens)).filter(
        col("length") >= min_lines
    )
    runs = (
        tokens.join(matches, "place")
        .withColumn("last", expr("place + length - 1"))
        .selectExpr(
            *DOCUMENT_KEY,
            "line as start",
            "line + length as end",
            "last",
            "bytes_before",
        )
        .join(
            tokens.selectExpr("place as last", "bytes_before + size as bytes_reached"),
            "last",
        )
    )
    meets_min_bytes = col("bytes_reached") - col("bytes_before") >= min_bytes
    return remove_units(docs, runs.filter(meets_min_bytes), Texts.lines, "n_lines")


def _find_repeated_lines(texts: DataFrame) -> DataFrame:
    """Return duplicated lines as tokens. A unique line ends a sequence, since no repeated run can span it."""
    lines = store(
        map_batches(
            texts,
            _hash_lines,
            "doc_id long, variant int, line int, size int, digest binary",
        )
    )
    duplicate_digests = lines.groupBy("digest").count().filter("count > 1")
    token_ids = store(
        duplicate_digests.select("digest", monotonically_increasing_id().alias("token"))
    )

    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    sequence_window = Window.partitionBy(*DOCUMENT_KEY, "skipped")
    # Range partitioning by document key is reused by every step below, and makes ``place`` increase with the id.
    return store(
        lines.join(token_ids, "digest")
        .drop("digest")
        .repartitionByRange(*DOCUMENT_KEY)
        .distinct()
        .withColumn("skipped", col("line") - row_number().over(document_window))
        .withColumn("bytes_before", F.sum("size").over(document_window) - col("size"))
        .withColumn("remaining", F.max("line").over(sequence_window) - col("line") + 1)
        .orderBy(*DOCUMENT_KEY, "line")
        .withColumn("place", monotonically_increasing_id())
        .withColumn("end", col("place") + col("remaining"))
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        lines = Texts.of(batch["text"]).lines()
        row_indices = lengths_to_row_indices(lines.counts)
        digests = list(map(xxh3_128_digest, lines.to_arrow().to_pylist()))
        keys = (batch[name].take(row_indices) for name in DOCUMENT_KEY)
        yield *keys, np.arange(len(row_indices)) - lines.offsets[
            row_indices
        ], lines.ends - lines.starts, digests
