"""Test MinHash near-duplicate clusters against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from claimsieve.llm import minhash
from claimsieve.llm.minhash import MinHasher, near_duplicates
from tests.llm.corpora import (
    apply_random_edits,
    create_docs_df,
    generate_text,
    add_edge_case_rows,
)


def shingle_set(text, shingle_size):
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def assert_matches_brute_force(spark, rows, shingle_size):
    doc_shingles = [(doc_id, shingle_set(text, shingle_size)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(doc_shingles, 2):
        if (
            None not in (a, b)
            and left
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted([component[a], component[b]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    expected = Counter(
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    )

    docs = create_docs_df(spark, rows).withColumns(
        {name: lit("own") for name in ("kept", "size", "component")}
    )
    result = near_duplicates(docs, shingle_size).collect()
    assert (
        Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in result)
        == expected
    )
    assert {(r.size, r.component) for r in result} == {("own", "own")}
    assert not all(r.kept for r in result)


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_signatures_estimate_jaccard_similarity(size):
    hasher = MinHasher(2, 64, 8)
    rng = np.random.default_rng(size)
    estimates = []
    for _ in range(30):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        left, right = (
            hasher.signature(np.sort(subset))
            for subset in (union[size // 10 :], union[: -size // 10])
        )
        assert set(left) <= set(union)
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.02)
    assert np.std(estimates) < 0.04


def test_clusters_near_threshold_and_edge_case_rows(spark):
    rng, texts = random.Random(5), []
    for _ in range(12):
        texts += [
            base := generate_text(rng, rng.randrange(50, 200)),
            base.replace("k", "K").replace(" ", " \n"),
        ]
        for _ in range(6):
            texts.append(
                apply_random_edits(
                    rng, rng.choice([base, texts[-1]]), rng.randint(1, 4)
                )
            )
    long_text = generate_text(rng, 30_000)
    # Sharing four of five shingles meets the 80% threshold exactly; three of four is below it.
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 200),
        "a b c d e f g h i",
        "a b c d e f g h",
        "j k l m n o p q",
        "j k l m n o p",
    ]
    assert_matches_brute_force(
        spark,
        add_edge_case_rows(list(zip(rng.sample(range(999), len(texts)), texts))),
        5,
    )


def test_finds_duplicate_pairs_that_match_no_bucket_centre(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(minhash, "CENTRE_GROWTH", 2)
    rng = random.Random(6)
    # A constant signature puts all texts in the same LSH buckets, whose centre matches none of the other texts.
    monkeypatch.setattr(
        MinHasher, "signature", lambda self, shingles: np.zeros(512, np.uint64)
    )
    texts = [
        "centre",
        *(
            apply_random_edits(rng, base, 2)
            for base in (generate_text(rng, 70) for _ in range(5))
            for _ in range(4)
        ),
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 2)


def test_empty_input(spark):
    assert near_duplicates(create_docs_df(spark, [])).collect() == []
