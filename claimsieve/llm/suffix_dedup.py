"""Exact substring deduplication: remove bytes duplicated from an earlier document using a distributed suffix sort.

Shuffling every suffix would move fifty times the corpus size. Instead, each suffix is assigned an anchor (minimizer):
the substring of its first ``min_bytes`` with the smallest hash. Equal suffixes have equal anchors, and consecutive
suffixes usually share one, so they are shuffled as a single bundle keyed by the anchor's bytes (``lead``).

1. Drop bundles with a unique anchor, since none of their suffixes can be duplicates.
2. Range-partition the rest by ``lead`` using sampled bounds, splitting hot keys further by document.
3. In each bucket, sort bundles by multikey quicksort, then sort the suffixes of distinct bundles that share a key.
4. Compare suffixes with a bucket's first or last key across bucket boundaries.

Hashes only determine which suffixes are sorted together. Every removal is verified by comparing the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, explode

from claimsieve.llm.arrays import (
    flag_run_starts,
    get_doubling_shifts,
    flatten,
    concat_ranges,
    lengths_to_row_indices,
    find_runs,
    compute_rolling_hashes,
)
from claimsieve.llm.frames import (
    DOCUMENT_KEY,
    select_corpus,
    map_batches,
    store,
    join_texts,
)
from claimsieve.llm.repeats import find_repeated_fingerprints
from claimsieve.llm.spans import remove_bytes
from claimsieve.llm.texts import Texts, Words

BUNDLES_PER_BUCKET = 10_000

# An anchor's position in its slice must fit in the low 16 bits of a 32-bit key; the high bits hold its hash.
_SUFFIXES_PER_SLICE = 60_000
_MAX_MARGIN = 63


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every run of at least ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Adds ``kept`` (binary, since a removal may split a character), ``n_bytes``, ``n_removed`` and the maximal
    ``removed`` spans. Matches are computed on the original input and never span documents. Duplicates within a document
    or among rows with the same id are preserved, as are texts shorter than ``min_bytes`` and rows with a null id.
    Null text is treated as empty.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts_df = select_corpus(docs)
    bundler = SuffixBundler(min_bytes)
    repeated_anchors_df = store(
        find_repeated_fingerprints(texts_df, bundler.anchors).select("doc_id", "place")
    )
    # Materialize first, because sampling the range partition bounds reads the input a second time.
    candidates_df = store(
        join_texts(
            repeated_anchors_df.groupBy("doc_id").agg(
                collect_set("place").alias("places")
            ),
            texts_df,
        )
    )
    bundles_df = map_batches(
        candidates_df,
        bundler.cut,
        "lead binary, around binary, doc_id long, variant int, anchor int",
    )
    buckets_df = bundles_df.repartitionByRange("lead", "doc_id").sortWithinPartitions(
        "lead"
    )
    spans_df = store(
        map_batches(
            buckets_df,
            bundler.compare,
            "doc_id long, variant int, start int, end int, suffix binary",
        )
    )
    cross_bucket_df = _find_cross_bucket_duplicates(
        spans_df.filter("suffix is not null")
    ).withColumn("end", col("start") + min_bytes)
    return remove_bytes(
        docs, spans_df.filter("suffix is null").drop("suffix").union(cross_bucket_df)
    )


def _find_cross_bucket_duplicates(suffixes_df: DataFrame) -> DataFrame:
    """Return the document key and ``start`` of each suffix that occurs in another bucket with a smaller document id.

    Each bucket emits a suffix only for its earliest document. Once that document's occurrences are aggregated, even the
    most frequent suffix has one row per bucket. Spark can split any remaining skew because the other join side is
    materialized.
    """
    grouped_df = store(
        suffixes_df.groupBy("suffix", *DOCUMENT_KEY).agg(
            collect_list("start").alias("starts")
        )
    )
    earliest_df = store(
        grouped_df.groupBy("suffix").agg(F.min("doc_id").alias("first_id"))
    )
    duplicates_df = grouped_df.join(earliest_df, "suffix").filter("doc_id > first_id")
    return duplicates_df.select(*DOCUMENT_KEY, explode("starts").alias("start"))


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and a mask of the sorted rows that differ from their predecessor.

    Each partition is split three ways on a pivot's next eight bytes, and only the rows equal to the pivot advance to
    the following bytes. All partitions at the same recursion level are split in one vectorized step.
    """
    n_rows, width = strings.shape
    digits = (
        np.pad(strings, [(0, 0), (0, -width % 8)])
        .view(">u8")
        .T.astype(np.uint64, order="C")
        .ravel()
    )
    order = np.arange(n_rows)
    is_run_start = np.zeros(n_rows, bool)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while True:
        is_run_start[starts[sizes > 0]] = True
        unsorted = np.flatnonzero((sizes > 1) & (8 * depths < width))
        if not len(unsorted):
            return order, is_run_start
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        rows = order[concat_ranges(starts, sizes)]
        partition_ids = lengths_to_row_indices(sizes)
        digit = digits[(depths * n_rows)[partition_ids] + rows]
        pivot = digits[depths * n_rows + order[starts + rng.integers(sizes)]][
            partition_ids
        ]
        subpartitions = []
        for mask, depth_increment in (
            (digit < pivot, 0),
            (digit == pivot, 1),
            (digit > pivot, 0),
        ):
            selected = np.flatnonzero(mask)
            sizes = np.bincount(partition_ids[selected], minlength=len(starts))
            order[concat_ranges(starts, sizes)] = rows[selected]
            subpartitions.append((starts, sizes, depths + depth_increment))
            starts = starts + sizes
        starts, sizes, depths = map(np.concatenate, zip(*subpartitions))


def _flag_later_duplicates(
    strings: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag rows that duplicate a row with a smaller document id. Also return one row index per distinct string."""
    order, is_run_start = multikey_quicksort(strings)
    starts, sizes = find_runs(is_run_start)
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids[order] > np.repeat(
        np.minimum.reduceat(doc_ids[order], starts), sizes
    )
    return is_duplicate, order[starts]


def _rows_to_arrow(matrix: np.ndarray) -> pa.Array:
    return Texts(
        matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
    ).to_arrow()


@dataclass(frozen=True)
class SuffixBundler:
    """Builds and compares bundles of suffixes truncated to ``depth`` bytes.

    A bundle consists of the anchor's bytes (``lead``) and their context (``around``). The context holds ``margin`` bytes
    from each side, zeroed where no suffix in the bundle covers them, followed by the covered length on each side.
    """

    depth: int

    @property
    def margin(self) -> int:
        return min(3 * self.depth // 5, _MAX_MARGIN)

    @property
    def lead(self) -> int:
        return self.depth - self.margin

    def anchors(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each bundle's row index, packed location (anchor offset and context lengths) and anchor hash."""
        n_suffixes = max(len(texts.data) - self.depth + 1, 0)
        bundle_starts = [np.empty(0, np.int64)]
        anchor_chunks = [np.empty(0, np.int64)]
        for base in range(0, n_suffixes, _SUFFIXES_PER_SLICE):
            chunk = texts.data[
                base : base + _SUFFIXES_PER_SLICE + self.depth - 1
            ].astype(np.uint32)
            keys = compute_rolling_hashes(chunk, self.lead) * 0x9E3779B1 & 0xFFFF0000
            keys |= np.arange(len(keys), dtype=np.uint32)
            for shift in get_doubling_shifts(self.margin + 1):
                keys = np.minimum(keys[:-shift], keys[shift:])
            run_starts = np.flatnonzero(flag_run_starts(keys))
            bundle_starts.append(base + run_starts)
            anchor_chunks.append(base + (keys[run_starts] & 0xFFFF).astype(np.int64))
        bounds, anchors = np.concatenate(
            [*bundle_starts, [n_suffixes]]
        ), np.concatenate(anchor_chunks)

        rows = np.searchsorted(texts.offsets, anchors, "right") - 1
        first = np.maximum(bounds[:-1], texts.offsets[rows])
        last = np.minimum(bounds[1:] - 1, texts.offsets[rows + 1] - self.depth)
        rows, anchors, first, last = (
            column[first <= last] for column in (rows, anchors, first, last)
        )
        locations = (
            (anchors - texts.offsets[rows]) << 16
            | (anchors - first) << 8
            | (last + self.margin - anchors)
        )
        return (
            rows,
            locations,
            Words(
                texts,
                anchors,
                anchors + self.lead,
                np.searchsorted(anchors, texts.offsets),
            ).hashes(),
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Extract bundles from each document's text at the packed locations in its ``places`` column."""
        margin = self.margin
        anchor_end = self.margin + self.lead
        for batch in batches:
            texts = Texts.of(batch["text"])
            all_windows = sliding_window_view(
                np.pad(texts.data, (margin, anchor_end)), anchor_end + margin
            )
            all_rows, all_locations = flatten(batch["places"])
            for offset in range(0, len(all_locations), BUNDLES_PER_BUCKET):
                chunk = slice(offset, offset + BUNDLES_PER_BUCKET)
                rows, locations = all_rows[chunk], all_locations[chunk].to_numpy()
                # A location may be out of bounds if it came from a longer text with the same id.
                in_bounds = (locations >> 16) + self.lead + (
                    locations & 0xFF
                ) <= texts.lengths[rows]
                rows, anchors, left, right = (
                    rows[in_bounds],
                    locations[in_bounds] >> 16,
                    locations[in_bounds] >> 8 & 0xFF,
                    locations[in_bounds] & 0xFF,
                )
                windows = all_windows[texts.offsets[rows] + anchors]
                left_context = windows[:, :margin] * (
                    np.arange(margin)[::-1] < left[:, None]
                )
                right_context = windows[:, anchor_end:] * (
                    np.arange(margin) < right[:, None]
                )
                context = np.column_stack(
                    [
                        left_context,
                        right_context,
                        left.astype(np.uint8),
                        right.astype(np.uint8),
                    ]
                )
                keys = (batch[name].take(rows) for name in ("doc_id", "variant"))
                yield _rows_to_arrow(windows[:, margin:anchor_end]), _rows_to_arrow(
                    context
                ), *keys, anchors

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the spans to remove, plus the suffixes (with their bytes) that need a cross-bucket duplicate check."""
        for batch in batches:
            for offset in range(0, len(batch), BUNDLES_PER_BUCKET):
                yield from self._compare_bucket(batch.slice(offset, BUNDLES_PER_BUCKET))

    def _compare_bucket(self, bucket: pa.RecordBatch) -> Iterator[tuple]:
        anchor_bytes, context = (
            Texts.of(bucket[name]).data.reshape(len(bucket), -1)
            for name in ("lead", "around")
        )
        doc_ids, variants, anchors = (
            bucket[name].to_numpy() for name in ("doc_id", "variant", "anchor")
        )
        left, right = context[:, -2:].T.astype(np.int64)

        def build_spans(
            rows: np.ndarray,
            starts: np.ndarray,
            ends: np.ndarray,
            suffixes: pa.Array | None = None,
        ) -> tuple:
            suffixes = pa.nulls(len(rows)) if suffixes is None else suffixes
            return (
                doc_ids[rows],
                variants[rows],
                anchors[rows] + starts,
                anchors[rows] + ends,
                suffixes,
            )

        is_duplicate, distinct_rows = _flag_later_duplicates(
            np.hstack([anchor_bytes, context]), doc_ids
        )
        yield build_spans(
            np.flatnonzero(is_duplicate),
            -left[is_duplicate],
            self.lead + right[is_duplicate],
        )

        group_ids = np.cumsum(flag_run_starts(*anchor_bytes.T)) - 1
        on_boundary = (group_ids == 0) | (group_ids == group_ids[-1])
        has_multiple_contexts = np.bincount(group_ids[distinct_rows])[group_ids] > 1
        rows_to_expand = np.flatnonzero(
            ~is_duplicate & (has_multiple_contexts | on_boundary)
        )
        suffix_counts = (left + right - self.margin + 1)[rows_to_expand]
        rows, starts = np.repeat(rows_to_expand, suffix_counts), concat_ranges(
            -left[rows_to_expand], suffix_counts
        )
        windows = np.hstack(
            [context[:, : self.margin], anchor_bytes, context[:, self.margin : -2]]
        )
        suffixes = sliding_window_view(windows, self.depth, axis=1)[
            rows, self.margin + starts
        ]
        is_duplicate, _ = _flag_later_duplicates(suffixes, doc_ids[rows])
        unresolved = ~is_duplicate & on_boundary[rows]
        yield build_spans(
            rows[unresolved],
            starts[unresolved],
            starts[unresolved] + self.depth,
            _rows_to_arrow(suffixes[unresolved]),
        )

        # All suffixes in a bundle overlap at its anchor, so any subset merges into a single span.
        rows, starts = rows[is_duplicate], starts[is_duplicate]
        run_starts, run_lengths = find_runs(flag_run_starts(rows))
        yield build_spans(
            rows[run_starts],
            starts[run_starts],
            starts[run_starts + run_lengths - 1] + self.depth,
        )
