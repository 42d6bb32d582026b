"""Test word-level deduplication and the suffix automaton against brute-force references."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from claimsieve.llm import substring_dedup
from claimsieve.llm.substring_dedup import remove_repeated_words
from claimsieve.llm.suffix_automaton import SuffixAutomaton
from claimsieve.llm.texts import Texts
from tests.llm.corpora import (
    flag_duplicate_spans,
    apply_random_edits,
    create_docs_df,
    generate_overlapping_texts,
    generate_text,
    spans_of,
    add_edge_case_rows,
)


def split_words(text):
    return tuple((text or "").encode().split())


def assert_matches_brute_force(spark, rows, width):
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    expected = Counter(
        (
            doc_id,
            len(words),
            sum(flags),
            tuple(spans_of(flags)),
            tuple(w for w, is_duplicate in zip(words, flags) if not is_duplicate),
        )
        for (doc_id, words), flags in zip(
            tokenized, flag_duplicate_spans(tokenized, width)
        )
    )
    docs_df = create_docs_df(spark, rows).withColumns(
        {name: lit("own") for name in ("n_words", "shard", "first")}
    )
    result = remove_repeated_words(docs_df, width).collect()
    assert (
        Counter(
            (r.doc_id, r.n_words, r.n_removed, tuple(r.removed), split_words(r.text))
            for r in result
        )
        == expected
    )
    assert {(r.shard, r.first) for r in result} == {("own", "own")}
    assert any(r.n_removed for r in result)
    return {r.doc_id: r.text for r in result}


@pytest.mark.parametrize("seed", range(5))
def test_matching_statistics_count_only_earlier_documents(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choices("aab", k=rng.randrange(30))) for _ in range(12)]
    query_texts = [*texts, "abcaab"]
    indexed_words, query_words = (
        Texts.of(pa.array(map(" ".join, corpus))).words()
        for corpus in (texts, query_texts)
    )
    expected = [
        max(
            length
            for length in range(end + 1)
            if not length
            or any(
                text[end - length : end] in earlier_text
                for earlier_text in texts[:doc_id]
            )
        )
        for doc_id, text in enumerate(query_texts)
        for end in range(1, len(text) + 1)
    ]
    automaton = SuffixAutomaton.build(indexed_words, np.arange(12))
    assert (
        automaton.matching_statistics(query_words, np.arange(13)).tolist() == expected
    )


@pytest.mark.parametrize("width, broadcast_bytes", [(13, 10**7), (3, 0)])
def test_matches_brute_force_with_and_without_broadcast(
    spark, as_on_a_cluster, monkeypatch, width, broadcast_bytes
):
    monkeypatch.setattr(substring_dedup, "WINDOWS_PER_PASSAGE", 16)
    monkeypatch.setattr(substring_dedup, "WORDS_PER_SHARD", 150)
    monkeypatch.setattr(substring_dedup, "VISITING_WORDS_PER_TASK", 200)
    monkeypatch.setattr(
        substring_dedup, "MAX_BROADCAST_AUTOMATON_BYTES", broadcast_bytes
    )
    assert_matches_brute_force(
        spark, add_edge_case_rows(generate_overlapping_texts(width)), width
    )


def test_handles_long_texts_and_length_threshold_and_preserves_whitespace(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 40_000)
    phrase = " ".join(map(str, range(13)))
    rows = list(
        enumerate(
            [
                long_text,
                apply_random_edits(rng, long_text, 900),
                phrase,
                f" a\n\n{phrase}\tb  c\n",
                f"d {phrase}\n",
                phrase[:-3],
            ],
            1,
        )
    )
    texts = assert_matches_brute_force(spark, rows, 13)
    assert [texts[doc_id] for doc_id in (3, 4, 5, 6)] == [
        phrase,
        " a\n\nb  c\n",
        "d\n",
        phrase[:-3],
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_words(create_docs_df(spark, [])).collect() == []
