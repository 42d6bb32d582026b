"""Test sharded BM25 search with pruning against brute-force scoring."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from claimsieve.llm import search
from claimsieve.llm.search import QueryBlock, Shard, build_index, search_top_k
from tests.llm.corpora import create_docs_df


def generate_zipf_texts(count):
    rng = random.Random(10)
    weights = [1 / rank for rank in range(1, 2001)]
    vocabulary = [f"w{i}" for i in range(2000)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 90)))
        for _ in range(count)
    ]


def brute_force_search(rows, query, k):
    docs = [
        (doc_id, Counter(re.findall(r"\w+", (text or "").lower())))
        for doc_id, text in rows
        if doc_id is not None
    ]
    avg_doc_length = sum(terms.total() for _, terms in docs) / len(docs)
    doc_freq = Counter(term for _, terms in docs for term in terms)

    def compute_bm25(terms):
        norm = 1.2 * (0.25 + 0.75 * terms.total() / avg_doc_length)
        return math.fsum(
            math.log(1 + (len(docs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * terms[term]
            * 2.2
            / (terms[term] + norm)
            for term in terms.keys() & re.findall(r"\w+", (query or "").lower())
        )

    top_k = sorted((-compute_bm25(terms), doc_id) for doc_id, terms in docs)[:k]
    return [
        (rank, doc_id, pytest.approx(-neg_score, abs=1e-5))
        for rank, (neg_score, doc_id) in enumerate(top_k, 1)
        if neg_score
    ]


@pytest.mark.parametrize("small_parts", [False, True])
def test_matches_brute_force_regardless_of_sharding(spark, monkeypatch, small_parts):
    if small_parts:
        monkeypatch.setattr(search, "ENTRIES_PER_SHARD", 500)
        monkeypatch.setattr(search, "ENTRIES_PER_QUERY_BLOCK", 400)
        monkeypatch.setattr(search, "LISTS_PER_MERGE", 2)
    texts = [
        *generate_zipf_texts(400),
        *["Tied, TIED words"] * 12,
        None,
        "",
        "?!",
        "Ünique—wörd",
        "w1 w2 " * 50_000,
    ]
    rows = [*enumerate(texts, -20), (-20, texts[0]), (None, texts[1])]
    queries = dict(
        enumerate(
            [*texts[:400:25], *texts[-6:], "w0", "ünique", "absent", "absent w1999 w3"]
        )
    )
    queries_df = create_docs_df(
        spark, [*queries.items(), (0, queries[0]), (None, "w0")]
    ).toDF("query_id", "text")

    index = build_index(
        create_docs_df(spark, rows, 5).withColumns({"terms": lit(1), "score": lit(2)})
    )
    result = sorted(search_top_k(index, queries_df, 7).collect())
    assert {r.query_id for r in result} < queries.keys()
    for query_id, text in queries.items():
        assert [r[1:] for r in result if r.query_id == query_id] == brute_force_search(
            rows, text, 7
        )


def test_pruning_skips_full_scoring_for_most_documents():
    texts = generate_zipf_texts(3000)
    (row,) = search._build_shards(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    (arrays,) = search._read_shards(
        [pa.record_batch(row[2:], names=list(search._SHARD_ARRAYS))]
    )
    terms = search._count_terms(pa.array(["w0 w1 w5 w80 w400"]))[2]
    doc_freq = pa.table({"term": arrays["terms"], "df": arrays["sizes"]})
    block = QueryBlock(
        pa.table({"query_id": [1], "terms": [terms]}),
        doc_freq,
        len(texts),
        45,
        10,
        1.2,
        0.75,
    )
    shard = Shard(arrays, block)
    shard.improve(block.number(terms), np.zeros(10), np.zeros(10, np.int64))
    assert 10 <= shard.evaluated < len(texts) / 20


def test_handles_empty_documents_or_queries(spark):
    docs_df = create_docs_df(spark, [(1, "word")])
    empty_df = create_docs_df(spark, [])
    assert (
        search_top_k(build_index(empty_df), docs_df.toDF("query_id", "text")).collect()
        == []
    )
    assert (
        search_top_k(build_index(docs_df), empty_df.toDF("query_id", "text")).collect()
        == []
    )
