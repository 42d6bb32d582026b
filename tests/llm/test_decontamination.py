"""Test rolling SimHash, the Hamming index and detection of injected benchmark items."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from claimsieve.llm import decontamination
from claimsieve.llm.decontamination import (
    HammingIndex,
    find_leaks,
    compute_simhashes,
    expand_item_lines,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, generate_text


def create_items_df(spark, texts):
    return create_docs_df(spark, enumerate(texts)).toDF("item_id", "text")


@pytest.mark.parametrize("sizes", [[1, 7, 63], [64, 300], [500]])
def test_rolling_simhashes_match_brute_force(sizes):
    rng = np.random.default_rng(7)
    shingles = rng.integers(2**64, size=400, dtype=np.uint64)
    weights = rng.integers(1, 5, 400)
    shingles[100:200], weights[100:200] = 2**64 - 1, 4
    votes = (
        2 * np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ) * weights[:, None]
    for size, fingerprints in zip(sizes, compute_simhashes(shingles, weights, sizes)):
        expected = [
            np.packbits(votes[start : start + size].sum(axis=0) > 0).view(np.uint64)[0]
            for start in range(401 - size)
        ]
        assert fingerprints.tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(50)]
    queries = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), flips))
        for value in indexed
        for flips in range(14)
    ]
    matches = HammingIndex(np.array(indexed, np.uint64), radius).near(
        np.array(queries, np.uint64)
    )
    expected = {
        (i, j)
        for i, a in enumerate(queries)
        for j, b in enumerate(indexed)
        if (a ^ b).bit_count() <= radius
    }
    assert set(zip(*matches)) == expected


@pytest.mark.parametrize("entries_per_index", [10**7, 8000])
def test_detects_injected_items_without_false_positives(
    spark, monkeypatch, entries_per_index
):
    monkeypatch.setattr(decontamination, "ENTRIES_PER_INDEX", entries_per_index)
    rng = random.Random(8)
    sizes = [5, 6, 14, 23, 37, 59, 104, 400]
    items = [generate_text(rng, size) for size in sizes]
    reformatted_items = [text.upper().replace(" ", ", ") for text in items]
    rows = [
        (item_id, f"{generate_text(rng, 30)}\n{text}. {generate_text(rng, 9)}")
        for item_id, text in enumerate(reformatted_items)
    ]
    expected = {
        item_id: [(item_id, 30, 30 + size, 1.0)] for item_id, size in enumerate(sizes)
    }

    words = items[6].split()
    rows += [
        (20, " ".join([*words[:50], "changed", *words[51:]])),
        (21, f"{generate_text(rng, 8190)} {items[4]} {items[4]}"),
    ]
    rows += [(22, f"“{items[2]}” {items[3]}"), (None, items[2]), (None, items[2])]
    expected |= {
        20: [(6, 0, 104, 95 / 105)],
        21: [(4, 8190, 8227, 1.0)],
        22: [(2, 0, 14, 1.0), (3, 14, 37, 1.0)],
    }
    expected[None] = [(2, 0, 14, 1.0)]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "too short",
        " ".join(words[:60]),
        " ".join(words[60:]),
        *(generate_text(rng, 300) for _ in range(30)),
    ]
    docs = create_docs_df(
        spark, [*rows, rows[0], *enumerate(clean_texts, 100)]
    ).withColumns({"leaks": lit(1), "item_id": lit(2)})

    result = find_leaks(
        docs, create_items_df(spark, [*items, None, "", "too short"])
    ).collect()
    assert len(result) == len(rows) + 1 + len(clean_texts)
    for r in result:
        assert (r.leaks, r.contaminated, r.item_id) == (
            expected.get(r.doc_id, []),
            r.doc_id in expected,
            2,
        )


def test_downweights_shared_template_and_matches_single_long_line(spark):
    rng = random.Random(9)
    template = generate_text(rng, 104)
    question = generate_text(rng, 20)
    templated = [f"{template} {generate_text(rng, 10)}" for _ in range(8)]
    items = create_items_df(
        spark, [*templated, f"{question}\nAnswer: {generate_text(rng, 9)}"]
    )
    result = find_leaks(
        create_docs_df(
            spark, [(1, f"{template} {generate_text(rng, 10)}"), (2, question)]
        ),
        expand_item_lines(items),
    )
    assert dict(result["doc_id", "leaks"].collect()) == {1: [], 2: [(8, 0, 20, 1.0)]}


def test_empty_docs_or_empty_benchmark(spark):
    text = "one two three four five six"
    assert (
        find_leaks(create_docs_df(spark, []), create_items_df(spark, [text])).collect()
        == []
    )
    assert find_leaks(
        create_docs_df(spark, [(1, text)]), create_items_df(spark, [])
    ).collect() == [(1, text, [], False)]
