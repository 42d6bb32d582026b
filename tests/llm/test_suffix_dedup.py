"""Test byte-level deduplication against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from claimsieve.llm import suffix_dedup
from claimsieve.llm.suffix_dedup import multikey_quicksort, remove_repeated_bytes
from tests.llm.corpora import (
    flag_duplicate_spans,
    apply_random_edits,
    create_docs_df,
    generate_overlapping_texts,
    generate_text,
    spans_of,
    add_edge_case_rows,
)


def assert_matches_brute_force(spark, rows, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (
            doc_id,
            len(data),
            sum(flags),
            tuple(spans_of(flags)),
            bytes(b for b, is_duplicate in zip(data, flags) if not is_duplicate),
        )
        for (doc_id, data), flags in zip(encoded, flag_duplicate_spans(encoded, width))
    )
    docs_df = create_docs_df(spark, rows).withColumns(
        {name: lit("own") for name in ("kept", "variant", "spans", "_result")}
    )
    result = remove_repeated_bytes(docs_df, width).collect()
    assert (
        Counter(
            (r.doc_id, r.n_bytes, r.n_removed, tuple(r.removed), bytes(r.kept))
            for r in result
        )
        == expected
    )
    assert {(r.variant, r.spans, r["_result"]) for r in result} == {("own",) * 3}
    assert any(r.n_removed for r in result)


@pytest.mark.parametrize(
    "count, width", [(0, 5), (1, 1), (500, 3), (500, 8), (500, 50)]
)
def test_multikey_quicksort_sorts_rows_and_flags_group_starts(count, width):
    strings = (np.random.default_rng(width).random((count, width)) < 0.03).astype(
        np.uint8
    ) * 200
    order, is_group_start = multikey_quicksort(strings)
    sorted_rows = [bytes(row) for row in strings[order]]
    assert sorted_rows == sorted(map(bytes, strings))
    assert is_group_start.tolist() == [
        previous != current
        for previous, current in zip([None, *sorted_rows], sorted_rows)
    ]


@pytest.mark.parametrize("width, bucket", [(50, 7), (9, 10_000), (120, 50)])
def test_matches_brute_force_regardless_of_bucket_boundaries(
    spark, as_on_a_cluster, monkeypatch, width, bucket
):
    monkeypatch.setattr(suffix_dedup, "BUNDLES_PER_BUCKET", bucket)
    assert_matches_brute_force(
        spark, add_edge_case_rows(generate_overlapping_texts(width)), width
    )


def test_handles_long_texts_and_length_threshold(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 40_000)
    min_match = "".join(rng.choices("0123456789", k=50))
    rows = [
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 300)),
        (3, f"<{min_match}>"),
        (4, f"[{min_match}]"),
        (5, f"({min_match[:49]})"),
    ]
    assert_matches_brute_force(
        spark, [*rows, (6, min_match[:25]), (7, min_match[25:])], 50
    )


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(create_docs_df(spark, [])).collect() == []
