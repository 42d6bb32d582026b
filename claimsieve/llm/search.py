"""Exact BM25 top-k search over a sharded inverted index, pruned by block-max WAND.

Each task indexes the documents that it reads, so no text is shuffled. Shards are scored with corpus-wide document
frequencies and mean length, and term scores are quantized to multiples of ``SCORE_UNIT``. A document's score is
therefore independent of its shard and of summation order, and the per-shard top-k lists merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from claimsieve.llm.arrays import (
    to_list_array,
    flag_run_starts,
    flatten,
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    find_runs,
)
from claimsieve.llm.frames import (
    make_arrow_udf,
    split_into_blocks,
    map_batches,
    broadcast_model,
    store,
    store_with_total,
    valid_text,
)
from claimsieve.llm.texts import split_lowercase_terms
from claimsieve.sources.inputs import create_empty_df

# A shard is flushed once its combined number of postings and documents reaches this limit.
ENTRIES_PER_SHARD = 2_500_000
# Queries are broadcast in blocks of this many terms and result slots, each with its own pass over the index.
ENTRIES_PER_QUERY_BLOCK = 3_000_000
DOCS_PER_BLOCK = 32
# A posting list that covers at least this fraction of a shard's documents is only probed at pivots.
LONG_POSTING_LIST_RATIO = 1 / 5
LISTS_PER_MERGE = 1000
SCORE_UNIT = 2.0**-24

# Names and dtypes of a shard's arrays, which are stored as raw bytes.
_SHARD_ARRAYS = {
    "doc_ids": "<i8",
    "lengths": "<i4",
    "terms": "<i8",
    "sizes": "<i4",
    "docs": "<i4",
    "counts": "<i4",
}
_HITS_SCHEMA = "query_id long, hits array<struct<cost: double, doc_id: long>>"


@dataclass(frozen=True)
class SearchIndex:
    """Materialized index shards, with each ``term``'s document frequency ``df`` and corpus-wide size statistics."""

    shards: DataFrame
    frequencies: DataFrame
    n_docs: int
    mean_length: float


def build_index(docs: DataFrame) -> SearchIndex:
    """Index rows with a non-null id. Duplicate rows are counted and returned separately; null text has no terms.

    Terms are lowercased tokens split on whitespace and punctuation, stored as 64-bit hashes.
    """
    texts = docs.filter("doc_id is not null").select(
        col("doc_id").cast("long"), valid_text().alias("text")
    )
    schema = "n_docs long, n_terms long, " + ", ".join(
        f"{name} binary" for name in _SHARD_ARRAYS
    )
    shards = store(map_batches(texts, _build_shards, schema))
    n_docs, n_terms = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()

    def read_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return ((shard["terms"], shard["sizes"]) for shard in _read_shards(batches))

    shard_frequencies = map_batches(
        shards.select("terms", "sizes"), read_doc_frequencies, "term long, df int"
    )
    frequencies = store(shard_frequencies.groupBy("term").agg(F.sum("df").alias("df")))
    return SearchIndex(
        shards, frequencies, n_docs or 0, n_terms / n_docs if n_terms else 1.0
    )


def search_top_k(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents.

    ``queries`` has ``query_id`` and ``text``. A query is the set of all terms in the rows with its id; rows with a
    null id are skipped. A term adds ``ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b *
    length / mean length))``. Ties go to the smaller ``doc_id``. Documents that match none of the terms are omitted,
    so a null or empty query, or an empty index, returns no rows.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be positive, k1 not negative, and b from 0 to 1")

    def extract_distinct_terms(texts: pa.Array) -> list:
        _, sizes, terms, _ = _count_terms(texts)
        return [to_list_array(lengths_to_offsets(sizes), terms)]

    spark = queries.sparkSession
    terms = make_arrow_udf(extract_distinct_terms, "terms array<long>")(valid_text())[
        "terms"
    ]
    parsed = queries.filter("query_id is not null").select(
        col("query_id").cast("long"), terms.alias("terms")
    )
    parsed = parsed.groupBy("query_id").agg(
        array_distinct(F.flatten(collect_set("terms"))).alias("terms")
    )

    def search_block(block: DataFrame) -> DataFrame:
        frequencies = index.frequencies.join(
            block.select(explode("terms").alias("term")).distinct(), "term"
        )
        broadcast_block = broadcast_model(
            spark,
            QueryBlock(
                block.toArrow(),
                frequencies.toArrow(),
                index.n_docs,
                index.mean_length,
                k,
                k1,
                b,
            ),
        )
        hits = map_batches(
            index.shards,
            lambda batches: broadcast_block.value.search(_read_shards(batches)),
            _HITS_SCHEMA,
        )
        hits, max_task_id = store_with_total(
            hits.withColumn("task", spark_partition_id()), F.max("task")
        )
        broadcast_block.destroy()
        return _merge_top_k(hits, max_task_id + 1, k)

    blocks = split_into_blocks(
        parsed, ["query_id"], size("terms") + k, ENTRIES_PER_QUERY_BLOCK
    )
    merged = reduce(
        DataFrame.union,
        map(search_block, blocks),
        create_empty_df(spark, StructType.fromDDL(_HITS_SCHEMA)),
    )
    exploded = merged.select("query_id", posexplode("hits").alias("place", "hit"))
    score = (-col("hit.cost") * SCORE_UNIT).alias("score")
    return exploded.select(
        "query_id", (col("place") + 1).alias("rank"), "hit.doc_id", score
    )


def _merge_top_k(hits: DataFrame, n_tasks: int, k: int) -> DataFrame:
    """Tree-aggregate the per-task top-k lists for each query, so group size does not grow with the number of shards."""
    top_k = F.slice(sort_array(F.flatten(collect_list("hits"))), 1, k).alias("hits")
    while n_tasks > 1:
        hits = hits.groupBy(
            "query_id", expr(f"task div {LISTS_PER_MERGE} as task")
        ).agg(top_k)
        n_tasks = -(-n_tasks // LISTS_PER_MERGE)
    return hits.drop("task")


def _count_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return total and distinct term counts per text, the distinct terms grouped by text, and their frequencies."""
    words = split_lowercase_terms(texts)
    terms = words.hashes().view(np.int64)
    rows = lengths_to_row_indices(words.counts)
    for start, end in pairwise(words.offsets.tolist()):
        terms[start:end].sort()
    starts, counts = find_runs(flag_run_starts(rows, terms))
    return (
        words.counts,
        np.bincount(rows[starts], minlength=len(texts)),
        terms[starts],
        counts.astype(np.int32),
    )


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    buffer, n_entries = [], 0
    for batch in batches:
        buffer.append((batch["doc_id"].to_numpy().copy(), *_count_terms(batch["text"])))
        n_entries += len(batch) + len(buffer[-1][-1])
        if n_entries >= ENTRIES_PER_SHARD:
            yield _build_inverted_index(*map(np.concatenate, zip(*buffer)))
            buffer, n_entries = [], 0
    if buffer:
        yield _build_inverted_index(*map(np.concatenate, zip(*buffer)))


def _build_inverted_index(
    doc_ids: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    terms: np.ndarray,
    counts: np.ndarray,
) -> list:
    # Ordering documents by length puts similar scores in the same block, which keeps the block-max bound tight.
    by_length = np.argsort(lengths, kind="stable")
    order = concat_ranges(lengths_to_offsets(sizes)[by_length], sizes[by_length])
    by_term = np.argsort(terms[order], kind="stable")
    docs = lengths_to_row_indices(sizes[by_length])[by_term]
    order = order[by_term]
    starts, list_sizes = find_runs(flag_run_starts(terms[order]))
    arrays = (
        doc_ids[by_length],
        lengths[by_length],
        terms[order[starts]],
        list_sizes,
        docs,
        counts[order],
    )
    serialized = (
        [array.astype(dtype).tobytes()]
        for array, dtype in zip(arrays, _SHARD_ARRAYS.values())
    )
    return [[len(doc_ids)], [lengths.sum()], *serialized]


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        columns = [name for name in _SHARD_ARRAYS if name in batch.column_names]
        for row in range(len(batch)):
            yield {
                name: np.frombuffer(batch[name][row].as_py(), _SHARD_ARRAYS[name])
                for name in columns
            }


class QueryBlock:
    """A batch of queries, with the corpus-wide statistics of their terms."""

    def __init__(
        self,
        queries: pa.Table,
        frequencies: pa.Table,
        n_docs: int,
        mean_length: float,
        k: int,
        k1: float,
        b: float,
    ) -> None:
        self.k = k
        self._k1 = k1
        self._b = b
        self._mean_length = mean_length
        self.vocabulary, doc_freq = (
            column.to_numpy()
            for column in frequencies.sort_by("term").select(["term", "df"])
        )
        self._idf = np.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        self._query_ids = queries["query_id"].to_numpy().copy()
        rows, terms = flatten(queries["terms"].combine_chunks())
        term_ids = self.number(terms.to_numpy())
        self._terms = term_ids[term_ids >= 0]
        self._bounds = np.searchsorted(rows[term_ids >= 0], range(len(queries) + 1))

    def number(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's vocabulary index, or -1 if it is out of vocabulary."""
        return lookup_sorted(
            self.vocabulary, np.arange(len(self.vocabulary), dtype=np.int32), terms, -1
        )

    def impacts(
        self, term_ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's BM25 contribution, quantized to a positive integer in units of ``SCORE_UNIT``."""
        length_norm = self._k1 * (1 - self._b + self._b * lengths / self._mean_length)
        saturation = counts * (self._k1 + 1) / (counts + length_norm)
        return np.maximum(np.rint(self._idf[term_ids] * saturation / SCORE_UNIT), 1)

    def search(self, shards: Iterator[dict[str, np.ndarray]]) -> Iterator[tuple]:
        """Yield each query's top-k hits across all shards. The pruning threshold carries over between shards."""
        scores = np.zeros((len(self._query_ids), self.k))
        doc_ids = np.zeros(scores.shape, np.int64)
        for arrays in shards:
            shard = Shard(arrays, self)
            for query_index, (start, end) in enumerate(pairwise(self._bounds.tolist())):
                shard.improve(
                    self._terms[start:end], scores[query_index], doc_ids[query_index]
                )
        is_hit, has_hits = scores > 0, scores[:, 0] > 0
        hits = pa.StructArray.from_arrays(
            [-scores[is_hit], doc_ids[is_hit]], ["cost", "doc_id"]
        )
        yield self._query_ids[has_hits], to_list_array(
            lengths_to_offsets(is_hit.sum(axis=1)[has_hits]), hits
        )


class Shard:
    """A shard's posting lists for the terms of a query block.

    A long list is split into blocks of ``DOCS_PER_BLOCK`` documents, each with its maximum impact. A short list has
    few postings per block, so each posting is its own upper bound. ``evaluated`` counts the fully scored documents.
    """

    def __init__(self, arrays: dict[str, np.ndarray], block: QueryBlock) -> None:
        self._doc_ids = arrays["doc_ids"]
        self.evaluated = 0
        n_blocks = -(-len(self._doc_ids) // DOCS_PER_BLOCK)
        self._slots = n_blocks * DOCS_PER_BLOCK
        term_ids = block.number(arrays["terms"])
        starts = lengths_to_offsets(arrays["sizes"])[:-1]
        sizes = arrays["sizes"]

        def score_postings(list_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            positions = concat_ranges(starts[list_indices], sizes[list_indices])
            docs = arrays["docs"][positions].astype(np.intp)
            terms = np.repeat(term_ids[list_indices], sizes[list_indices])
            return docs, block.impacts(
                terms, arrays["counts"][positions], arrays["lengths"][docs]
            )

        is_long = sizes >= LONG_POSTING_LIST_RATIO * len(self._doc_ids)
        long_lists, short_lists = (
            np.flatnonzero((term_ids >= 0) & mask) for mask in (is_long, ~is_long)
        )
        docs, impacts = score_postings(long_lists)
        self._long_row = np.full(len(block.vocabulary), -1)
        self._long_row[term_ids[long_lists]] = np.arange(len(long_lists))
        self._long_impacts = np.zeros(len(long_lists) * self._slots)
        self._long_impacts[
            lengths_to_row_indices(sizes[long_lists]) * self._slots + docs
        ] = impacts
        self._block_maxima = self._long_impacts.reshape(
            len(long_lists), n_blocks, DOCS_PER_BLOCK
        ).max(axis=2)

        # Store short lists as byte strings so that hundreds can be concatenated in a single call.
        self._short_docs, self._short_impacts = np.full(
            (2, len(block.vocabulary)), b"", object
        )
        list_ranges = list(pairwise(lengths_to_offsets(sizes[short_lists]).tolist()))
        for buffers, column in zip(
            (self._short_docs, self._short_impacts), score_postings(short_lists)
        ):
            buffers[term_ids[short_lists]] = np.array(
                [column[start:end].tobytes() for start, end in list_ranges], object
            )

    def improve(
        self, terms: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        """Update a query's top-k ``scores`` and ``doc_ids`` in place.

        A pivot is a document whose upper bounds, summed over the query's posting lists, reach the lowest top-k score.
        All pivots are found at once instead of by advancing cursors. They are evaluated highest bound first, and each
        increase in the threshold prunes more of them without scoring.
        """
        docs = np.frombuffer(b"".join(self._short_docs[terms].tolist()), np.intp)
        partial_scores = np.bincount(
            docs,
            np.frombuffer(b"".join(self._short_impacts[terms].tolist())),
            self._slots,
        )
        long_rows = self._long_row[terms]
        long_rows = long_rows[long_rows >= 0]
        upper_bounds = partial_scores + np.repeat(
            self._block_maxima[long_rows].sum(axis=0), DOCS_PER_BLOCK
        )
        pivots = np.flatnonzero(
            upper_bounds[: len(self._doc_ids)] >= max(scores[-1], 1)
        )
        batch_size = 2 * len(scores)
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(-upper_bounds[pivots], batch_size)]
            candidates = pivots[:batch_size]
            pivots = pivots[batch_size:]
            batch_size = 8 * batch_size
            exact_scores = partial_scores[candidates] + self._long_impacts[
                long_rows[:, None] * self._slots + candidates
            ].sum(axis=0)
            self.evaluated += len(candidates)
            all_scores = np.concatenate([scores, exact_scores])
            all_ids = np.concatenate([doc_ids, self._doc_ids[candidates]])
            top_k = np.lexsort((all_ids, -all_scores))[: len(scores)]
            scores[:], doc_ids[:] = all_scores[top_k], all_ids[top_k]
            pivots = pivots[upper_bounds[pivots] >= scores[-1]]
