"""Remove word sequences duplicated from an earlier document by matching text against suffix automata.

Matching every document against every shard would be quadratic, so window fingerprints first determine which passages
to index (references) and which shard each passage of a later document must be matched against (probes). The automata
of the most heavily probed shards are broadcast if they are small enough. The others are built after shuffling
references and probes together, once per task-sized group of probes.

The automata compare the actual words, so a 64-bit fingerprint collision can cause a missed duplicate but never an
incorrect removal.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from claimsieve.llm.arrays import flatten, lengths_to_row_indices
from claimsieve.llm.frames import (
    ddl_to_arrow_schema,
    select_corpus,
    map_batches,
    map_groups,
    broadcast_model,
    store,
    store_with_total,
    to_record_batch,
    join_texts,
)
from claimsieve.llm.repeats import filter_later_duplicates, find_repeated_fingerprints
from claimsieve.llm.spans import remove_units
from claimsieve.llm.suffix_automaton import SuffixAutomaton
from claimsieve.llm.texts import Texts

WINDOWS_PER_PASSAGE = 256
WORDS_PER_SHARD = 120_000
VISITING_WORDS_PER_TASK = 1_000_000
MAX_BROADCAST_SHARDS = 4
MAX_BROADCAST_AUTOMATON_BYTES = 12 * 1024 * 1024

_PASSAGES_PER_BATCH = 1000
_PASSAGE_SCHEMA = "doc_id long, variant int, first long, shard long, copies long, is_reference boolean, text binary"
_SPAN_SCHEMA = "doc_id long, variant int, start long, end long"


def remove_repeated_words(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove from ``text`` every run of at least ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed`` and the merged
    ``removed`` word spans. Matching uses the original input. Duplicates within a document or among rows with the same
    id are kept, as are texts shorter than ``min_words`` and rows with a null id. Null text becomes an empty string.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_corpus(docs)
    duplicates = filter_later_duplicates(
        find_repeated_fingerprints(texts, partial(_fingerprint_windows, min_words))
    )
    requests, hot_shards = _assign_passages_to_shards(duplicates, min_words)
    passages = store(
        map_batches(join_texts(requests, texts), _extract_passages, _PASSAGE_SCHEMA)
    )

    automata = _collect_automata(
        passages.filter(col("is_reference") & col("shard").isin(hot_shards))
    )
    is_broadcast = col("shard").isin(list(automata))
    broadcast_matches = _match_by_broadcast(
        passages.filter(is_broadcast & ~col("is_reference")), automata, min_words
    )
    shuffle_matches = _match_by_shard(passages.filter(~is_broadcast), min_words)
    return remove_units(
        docs, broadcast_matches.union(shuffle_matches), Texts.words, "n_words"
    )


def _fingerprint_windows(
    width: int, texts: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, offsets = texts.words().shingles(width)
    rows = lengths_to_row_indices(np.diff(offsets))
    return rows, np.arange(len(rows)) - offsets[rows], hashes


def _assign_passages_to_shards(
    duplicates: DataFrame, width: int
) -> tuple[DataFrame, list[int]]:
    """Return the passages to extract from each document, with their shards, and the most heavily probed shards."""
    passage_keys = expr(f"place div {WINDOWS_PER_PASSAGE} own"), expr(
        f"owner_place div {WINDOWS_PER_PASSAGE} piece"
    )
    probes = store(
        duplicates.groupBy("doc_id", "owner_id", *passage_keys).agg(
            F.min("place").alias("first"),
            (F.max("place") + width).alias("end"),
            F.min("owner_place").alias("owner_first"),
            (F.max("owner_place") + width).alias("owner_end"),
        )
    )
    word_count = F.sum(col("end") - col("first"))
    references, n_reference_words = store_with_total(
        probes.groupBy("owner_id", "piece").agg(
            F.min("owner_first").alias("first"), F.max("owner_end").alias("end")
        ),
        word_count,
    )
    shard = pmod(
        xxhash64("owner_id", "piece"), n_reference_words // WORDS_PER_SHARD + 1
    ).alias("shard")
    shard_loads = store(probes.groupBy(shard).agg(word_count.alias("load")))
    hot_shards = [
        row.shard
        for row in shard_loads.orderBy(desc("load"), "shard").take(MAX_BROADCAST_SHARDS)
    ]

    passages = probes.select(
        "doc_id", "first", "end", shard, lit(False).alias("is_reference")
    )
    passages = passages.union(
        references.select("owner_id", "first", "end", shard, lit(True))
    ).join(shard_loads, "shard")
    n_replicas = ceil(col("load") / VISITING_WORDS_PER_TASK).alias("copies")
    request = struct("first", "end", "shard", n_replicas, "is_reference")
    return (
        passages.groupBy("doc_id").agg(collect_list(request).alias("requests")),
        hot_shards,
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        words = Texts.of(batch["text"]).words()
        rows, requests = flatten(batch["requests"])
        # Clamp the range, since a request can come from a longer text with the same id.
        starts = words.offsets[rows] + requests.field("first").to_numpy()
        ends = np.minimum(
            words.offsets[rows] + requests.field("end").to_numpy(),
            words.offsets[rows + 1],
        )
        non_empty = np.flatnonzero(starts < ends)
        for chunk in np.array_split(
            non_empty, len(non_empty) // _PASSAGES_PER_BATCH + 1
        ):
            keys = (batch[name].take(rows[chunk]) for name in ("doc_id", "variant"))
            metadata = (
                requests.field(name).take(chunk)
                for name in ("first", "shard", "copies", "is_reference")
            )
            yield *keys, *metadata, words.texts.cut(
                words.starts[starts[chunk]], words.ends[ends[chunk] - 1]
            ).to_arrow()


def _build_automaton(references: pa.Table) -> SuffixAutomaton:
    ordered = references.sort_by("doc_id")
    return SuffixAutomaton.build(
        Texts.of(ordered["text"].combine_chunks()).words(), ordered["doc_id"].to_numpy()
    )


def _find_maximal_matches(
    automaton: SuffixAutomaton, probes: pa.Table, min_words: int
) -> tuple:
    """Return the right-maximal matches of at least ``min_words`` words as document-relative spans."""
    words = Texts.of(probes["text"].combine_chunks()).words()
    doc_ids, variants, passage_starts = (
        probes[name].to_numpy() for name in ("doc_id", "variant", "first")
    )
    match_lengths = automaton.matching_statistics(words, doc_ids)
    last_positions = np.flatnonzero(
        (match_lengths >= min_words)
        & (np.append(match_lengths[1:], 0) <= match_lengths)
    )
    rows = np.searchsorted(words.offsets, last_positions, "right") - 1
    ends = passage_starts[rows] + last_positions + 1 - words.offsets[rows]
    return doc_ids[rows], variants[rows], ends - match_lengths[last_positions], ends


def _collect_automata(references: DataFrame) -> dict[int, SuffixAutomaton]:
    def build_serialized_automaton(shard: pa.Table) -> tuple:
        return [shard["shard"][0].as_py()], [
            pickle.dumps(vars(_build_automaton(shard)))
        ]

    serialized = map_groups(
        references.groupBy("shard"),
        build_serialized_automaton,
        "shard long, arrays binary",
    )
    broadcastable = serialized.filter(length("arrays") <= MAX_BROADCAST_AUTOMATON_BYTES)
    return {
        row.shard: SuffixAutomaton(**pickle.loads(row.arrays))
        for row in broadcastable.collect()
    }


def _match_by_broadcast(
    probes: DataFrame, automata: dict[int, SuffixAutomaton], min_words: int
) -> DataFrame:
    broadcast_automata = broadcast_model(probes.sparkSession, automata)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for shard in batch["shard"].unique().to_pylist():
                shard_probes = pa.table(batch.filter(pc.equal(batch["shard"], shard)))
                yield _find_maximal_matches(
                    broadcast_automata.value[shard], shard_probes, min_words
                )

    return map_batches(probes, match_batches, _SPAN_SCHEMA)


def _match_by_shard(passages: DataFrame, min_words: int) -> DataFrame:
    arrow_schema = ddl_to_arrow_schema(_SPAN_SCHEMA)

    def match_cogroup(references: pa.Table, probes: pa.Table) -> pa.Table:
        if not len(probes):
            return arrow_schema.empty_table()
        return pa.table(
            to_record_batch(
                _find_maximal_matches(_build_automaton(references), probes, min_words),
                arrow_schema,
            )
        )

    references = passages.filter("is_reference").withColumn(
        "copy", explode(expr("sequence(0L, copies - 1)"))
    )
    probes = passages.filter("not is_reference").withColumn(
        "copy", pmod(xxhash64("doc_id", "first"), "copies")
    )
    cogrouped = references.groupBy("shard", "copy").cogroup(
        probes.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(match_cogroup, _SPAN_SCHEMA)
