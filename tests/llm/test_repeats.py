"""Tests for the fingerprinting pass that finds candidates for exact deduplication."""

from __future__ import annotations

import random

import numpy as np
import pytest

from claimsieve.llm.repeats import pack_entries, salt_repeated_entries, unpack_entries
from claimsieve.llm.substring_dedup import remove_repeated_words
from claimsieve.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    flag_duplicate_spans,
    create_docs_df,
    generate_text,
    spans_of,
)


@pytest.mark.parametrize("count", [0, 1, 5000])
@pytest.mark.parametrize("buckets", [1, 40, 3000, 25_000_000])
def test_pack_entries_round_trips_and_buckets_by_fingerprint(count, buckets):
    entries = np.random.default_rng(count).integers(-(2**63), 2**63, (count, 3))
    entries[1::2, 0] = entries[: count // 2, 0]
    bucket_ids, payloads = pack_entries(entries, buckets)
    assert len(set(bucket_ids)) == len(payloads) and all(bucket_ids < buckets)
    assert sorted(unpack_entries(payloads).tolist()) == sorted(entries.tolist())
    fingerprints_per_bucket = [
        set(unpack_entries(payloads.slice(row, 1))[:, 0])
        for row in range(len(payloads))
    ]
    assert sum(map(len, fingerprints_per_bucket)) == len(set(entries[:, 0]))


@pytest.mark.parametrize("documents", [1, 50])
def test_repeated_fingerprint_is_emitted_unsalted_once_per_batch(documents):
    doc_ids = np.repeat(np.arange(documents) + 7, 1000)
    positions = np.tile(np.arange(1000), documents)
    entries = salt_repeated_entries(
        np.full(len(positions), 12345, np.uint64), doc_ids, positions
    )
    assert entries[entries[:, 0] == 12345].tolist() == [[12345, 7, 0]]


@pytest.mark.parametrize(
    "operator, width, split",
    [
        (remove_repeated_words, 13, lambda text: tuple(text.split())),
        (remove_repeated_bytes, 50, str.encode),
    ],
)
def test_removes_repeated_spans_only_if_present_in_earlier_document(
    spark, operator, width, split
):
    rng = random.Random(21)
    shared_phrase = generate_text(rng, 20)
    unshared_phrase = generate_text(rng, 20)
    repetitive_texts = [
        " ".join(f"{generate_text(rng, 15)} {phrase}" for _ in range(5))
        for phrase in (shared_phrase, unshared_phrase, shared_phrase)
    ]
    rows = list(enumerate([shared_phrase, "la " * 400, *repetitive_texts, "la " * 900]))
    docs_df = create_docs_df(spark, rows[:2], 1).union(
        create_docs_df(spark, rows[2:], 1)
    )
    duplicate_flags = flag_duplicate_spans(
        [(doc_id, split(text)) for doc_id, text in rows], width
    )
    assert [len(spans_of(flags)) for flags in duplicate_flags] == [0, 0, 5, 0, 5, 1]
    assert dict(operator(docs_df, width)["doc_id", "removed"].collect()) == dict(
        enumerate(map(spans_of, duplicate_flags))
    )
