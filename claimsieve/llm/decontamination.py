"""Detect benchmark contamination in documents using SimHash fingerprints of roughly item-length sliding windows.

Item lengths are rounded down by at most 20% to a small set of window sizes. Every document window of each size
gets a 64-bit fingerprint. Multi-index hashing over four 16-bit blocks finds all item windows within a Hamming radius.
Each candidate is verified by the exact weighted Jaccard similarity between the shingles of the full item and those
of the aligned document span.

Shingles that appear in many items are downweighted, so that shared question templates have little effect on matching.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    min_by,
    regexp_count,
    sort_array,
    split,
    struct,
)
from pyspark.sql.types import StructType

from claimsieve.llm.arrays import (
    to_list_array,
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
)
from claimsieve.llm.frames import (
    DOCUMENT_KEY,
    make_arrow_udf,
    split_into_blocks,
    select_keyed_texts,
    map_batches,
    broadcast_model,
    store,
    valid_text,
    join_findings,
)
from claimsieve.llm.texts import split_lowercase_terms
from claimsieve.sources.inputs import create_empty_df

# Larger benchmarks are sharded across several indexes, each requiring a separate scan of the documents.
ENTRIES_PER_INDEX = 4_000_000

# A shingle's weight drops by one each time its item frequency doubles. Only the most frequent are downweighted.
FULL_WEIGHT = 4
MAX_DOWNWEIGHTED_SHINGLES = 100_000

WINDOWS_PER_ITEM = 3

_BLOCKS, _BLOCK_BITS = 4, 16
_WINDOWS_PER_SLICE = 8192
_LEAK_SCHEMA = (
    "doc_id long, variant int, item_id long, start long, end long, similarity double"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 11,
) -> DataFrame:
    """Add ``leaks``, the best match for each benchmark item found in the text, and a ``contaminated`` flag.

    ``items`` must have ``item_id`` and ``text`` columns. Each leak has an ``item_id``, ``start`` and ``end`` word
    offsets, and a ``similarity``; ties go to the earliest match. Matching ignores case and punctuation. Exact copies
    are always detected, while edited copies need a window fingerprint within Hamming distance ``radius``.

    Null texts never match, nor do texts or items shorter than ``shingle_words`` words. All rows are checked,
    including those with a null id. If ``items`` is empty, no leaks are reported.
    """
    if shingle_words < 1 or not 0 <= radius < _BLOCKS * _BLOCK_BITS:
        raise ValueError("shingle_words must be positive, and radius from 0 to 63")

    def hash_shingles(texts: pa.Array) -> list:
        hashes, offsets = split_lowercase_terms(texts).shingles(shingle_words)
        return [to_list_array(offsets, hashes.view(np.int64))]

    spark = docs.sparkSession
    shingles = make_arrow_udf(hash_shingles, "shingles array<long>")(valid_text())[
        "shingles"
    ]
    items = store(
        items.select(col("item_id").cast("long"), shingles.alias("shingles")).distinct()
    )
    weights = _fit_shingle_weights(items)
    texts_df = select_keyed_texts(docs).withColumn("text", valid_text())

    def search_shard(shard_df: DataFrame) -> DataFrame:
        index = broadcast_model(
            spark,
            BenchmarkItemIndex(
                shard_df.toArrow(), weights, radius, shingle_words, min_similarity
            ),
        )
        shard_matches_df = store(
            map_batches(
                texts_df, lambda batches: map(index.value.search, batches), _LEAK_SCHEMA
            )
        )
        index.destroy()
        return shard_matches_df

    entry_count = F.size("shingles") + WINDOWS_PER_ITEM * _BLOCKS * len(
        _build_bit_flip_masks(radius)
    )
    shards = split_into_blocks(
        items.filter("size(shingles) > 0"),
        items.columns,
        entry_count,
        ENTRIES_PER_INDEX,
    )
    matches_df = reduce(
        DataFrame.union,
        map(search_shard, shards),
        create_empty_df(spark, StructType.fromDDL(_LEAK_SCHEMA)),
    )
    best_match = min_by(
        struct("item_id", "start", "end", "similarity"),
        expr("(-similarity, start, -end)"),
    )
    leaks_df = matches_df.groupBy(*DOCUMENT_KEY, "item_id").agg(
        best_match.alias("leak")
    )
    findings_df = leaks_df.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("leak")).alias("leaks")
    )

    def build_result(finding: Column) -> Column:
        leaks = coalesce(finding["leaks"], array())
        return struct(leaks.alias("leaks"), (F.size(leaks) > 0).alias("contaminated"))

    return join_findings(docs, findings_df, build_result)


def expand_item_lines(items: DataFrame, min_words: int = 13) -> DataFrame:
    """Add a row for each item line of at least ``min_words`` words, so a question can match without its answer."""
    lines_df = items.select("item_id", explode(split("text", "[\r\n]+")).alias("text"))
    return items.select("item_id", "text").union(
        lines_df.filter(regexp_count("text", lit(r"\S+")) >= min_words)
    )


@dataclass(frozen=True)
class ShingleWeights:
    """Weight lookup for downweighted shingles, sorted by hash. All other shingles default to ``FULL_WEIGHT``."""

    hashes: np.ndarray
    values: np.ndarray

    def of(self, shingles: np.ndarray) -> np.ndarray:
        return lookup_sorted(self.hashes, self.values, shingles, FULL_WEIGHT)


def _fit_shingle_weights(items: DataFrame) -> ShingleWeights:
    counts_df = (
        items.select("item_id", explode("shingles").alias("shingle"))
        .distinct()
        .groupBy("shingle")
        .count()
    )
    common = (
        counts_df.filter("count > 1")
        .orderBy(desc("count"), "shingle")
        .limit(MAX_DOWNWEIGHTED_SHINGLES)
        .toArrow()
    )
    hashes = common["shingle"].to_numpy().view(np.uint64)
    weights = np.maximum(
        FULL_WEIGHT - np.log2(common["count"].to_numpy()).astype(np.int64), 1
    )
    return ShingleWeights(np.sort(hashes), weights[np.argsort(hashes)])


def compute_simhashes(
    shingles: np.ndarray, weights: np.ndarray, sizes: list[int]
) -> Iterator[np.ndarray]:
    """Yield the SimHash fingerprints of all windows of each size. Bits are set by strict weighted majority vote."""
    counter_dtype = np.min_scalar_type(FULL_WEIGHT * max(sizes))
    # Pack several counters per 64-bit word. Carries cancel out when a prefix sum difference fits the counter dtype.
    votes = (
        np.unpackbits(shingles.view(np.uint8))
        .astype(counter_dtype, copy=False)
        .reshape(-1, 64)
        .view(np.uint64)
    )
    vote_sums = np.zeros((len(votes) + 1, votes.shape[1]), np.uint64)
    weight_sums = lengths_to_offsets(weights)
    np.cumsum(votes * weights.view(np.uint64)[:, None], axis=0, out=vote_sums[1:])
    for size in sizes:
        cutoff = ((weight_sums[size:] - weight_sums[:-size]) >> 1).astype(counter_dtype)
        yield np.packbits(
            (vote_sums[size:] - vote_sums[:-size]).view(counter_dtype) > cutoff[:, None]
        ).view(np.uint64)


def _build_bit_flip_masks(radius: int) -> np.ndarray:
    """Return all block-sized XOR masks with at most ``radius // _BLOCKS`` bits set.

    Any two fingerprints within ``radius`` have at least one block that differs by one of these masks.
    """
    return np.flatnonzero(
        np.bitwise_count(np.arange(1 << _BLOCK_BITS)) <= radius // _BLOCKS
    )


class HammingIndex:
    """Index for Hamming radius search. Each fingerprint is bucketed under all nearby values of each of its blocks."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        buckets = (
            self._slots(fingerprints)[:, None] ^ _build_bit_flip_masks(radius)
        ).ravel()
        self._filed = (
            np.argsort(buckets) // (len(buckets) // len(fingerprints))
        ).astype(np.int32)
        counts = np.bincount(buckets, minlength=_BLOCKS << _BLOCK_BITS)
        self._occupied = counts > 0
        self._bounds = lengths_to_offsets(counts).astype(np.int32)

    @staticmethod
    def _slots(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16) + np.tile(
            np.arange(_BLOCKS) << _BLOCK_BITS, len(fingerprints)
        )

    def near(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of (query, indexed) fingerprint pairs within the radius. Pairs may repeat per block."""
        buckets = self._slots(fingerprints)
        hits = np.flatnonzero(self._occupied[buckets])
        starts = self._bounds[buckets[hits]]
        counts = self._bounds[buckets[hits] + 1] - starts
        query_idx = np.repeat(hits // _BLOCKS, counts)
        candidate_idx = self._filed[concat_ranges(starts, counts)]
        within_radius = (
            np.bitwise_count(
                fingerprints[query_idx] ^ self._fingerprints[candidate_idx]
            )
            <= self._radius
        )
        return query_idx[within_radius], candidate_idx[within_radius]


class BenchmarkItemIndex:
    """Holds the shingles of a shard of benchmark items, with a Hamming index of sampled windows per window size."""

    def __init__(
        self,
        items: pa.Table,
        weights: ShingleWeights,
        radius: int,
        shingle_words: int,
        min_similarity: float,
    ) -> None:
        self._weights = weights
        self._shingle_words = shingle_words
        self._min_similarity = min_similarity
        self._item_ids = items["item_id"].to_pylist()
        self._shingles = [
            row.values.to_numpy().astype(np.uint64) for row in items["shingles"]
        ]
        windows_by_size: dict[int, list] = {}
        for item_idx, shingles in enumerate(self._shingles):
            size = len(shingles) - len(shingles) % 2 ** max(
                int(math.log2(len(shingles))) - 2, 0
            )
            (fingerprints,) = compute_simhashes(shingles, weights.of(shingles), [size])
            shifts = np.unique(
                np.linspace(0, len(fingerprints) - 1, WINDOWS_PER_ITEM).astype(int)
            )
            windows_by_size.setdefault(size, []).append(
                (fingerprints[shifts], np.full(len(shifts), item_idx), shifts)
            )
        self._by_size = {}
        for size, windows in windows_by_size.items():
            fingerprints, item_indices, shifts = map(np.concatenate, zip(*windows))
            self._by_size[size] = (
                HammingIndex(fingerprints, radius),
                item_indices,
                shifts,
            )

    def search(self, batch: pa.RecordBatch) -> list:
        """Return the document key, item id, span and similarity of each verified match."""
        shingles, offsets = split_lowercase_terms(batch["text"]).shingles(
            self._shingle_words
        )
        rows = []
        item_ids = []
        starts = []
        ends = []
        similarities = []
        for row, item_idx, start in set(self._candidates(shingles, offsets)):
            start, end = max(start, offsets[row]), min(
                start + len(self._shingles[item_idx]), offsets[row + 1]
            )
            similarity = self._similarity(self._shingles[item_idx], shingles[start:end])
            if similarity >= self._min_similarity:
                rows.append(row)
                item_ids.append(self._item_ids[item_idx])
                starts.append(start - offsets[row])
                ends.append(end - offsets[row] + self._shingle_words - 1)
                similarities.append(similarity)
        keys = batch.select(DOCUMENT_KEY).take(np.array(rows, np.int64))
        return [*keys.columns, item_ids, starts, ends, similarities]

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item index, aligned start) for each document window within the radius of an item window."""
        sizes = list(self._by_size)
        for chunk_start in range(0, len(shingles) if sizes else 0, _WINDOWS_PER_SLICE):
            chunk = shingles[
                chunk_start : chunk_start + _WINDOWS_PER_SLICE + max(sizes) - 1
            ]
            for size, fingerprints in zip(
                sizes, compute_simhashes(chunk, self._weights.of(chunk), sizes)
            ):
                index, item_indices, shifts = self._by_size[size]
                window_starts, hits = index.near(fingerprints[:_WINDOWS_PER_SLICE])
                rows = (
                    np.searchsorted(offsets, chunk_start + window_starts, "right") - 1
                )
                candidates = np.column_stack(
                    [
                        rows,
                        item_indices[hits],
                        chunk_start + window_starts - shifts[hits],
                    ]
                )
                yield from map(
                    tuple,
                    candidates[
                        chunk_start + window_starts + size <= offsets[rows + 1]
                    ].tolist(),
                )

    def _similarity(self, left: np.ndarray, right: np.ndarray) -> float:
        intersection = np.fromiter(
            (Counter(left.tolist()) & Counter(right.tolist())).elements(), np.uint64
        )
        overlap, left_weight, right_weight = (
            self._weights.of(hashes).sum() for hashes in (intersection, left, right)
        )
        return overlap / (left_weight + right_weight - overlap)
