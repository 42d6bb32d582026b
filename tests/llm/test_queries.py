"""Test the LLM jobs on sample documents against reference SQL, the tokenizers library and held-out labels."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from claimsieve.crosscheck import get_expected_sql
from claimsieve.llm import queries
from claimsieve.llm.pieces import tokenizer_path
from tests.support import to_multiset


@pytest.fixture(scope="module")
def source(data_root):
    return str(data_root / "sf0.01")


def read_rows_by_id(source, table_name):
    rows = pq.read_table(f"{source}/{table_name}.parquet").to_pylist()
    return dict(sorted((next(iter(row.values())), row) for row in rows))


@pytest.mark.parametrize(
    "job",
    [queries.repeated_bytes, queries.repeated_words, queries.near_duplicate_groups],
)
def test_dedup_jobs_match_reference_sql(spark, source, job):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source}/documents.parquet").create_view("documents")
        expected = connection.sql(get_expected_sql(job)).to_arrow_table()
    result = job(spark, source).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(result) == to_multiset(expected)


def test_token_digests_match_tokenizers_library(spark, source):
    docs = read_rows_by_id(source, "documents")
    word_tokenizer, byte_tokenizer = map(
        Tokenizer.from_file,
        map(tokenizer_path, (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER)),
    )
    encoded_docs = [word_tokenizer.encode(doc["text"]).ids for doc in docs.values()]
    assert sorted(queries.bpe_round_trip(spark, source).collect()) == [
        (
            doc_id,
            len(token_ids),
            sha256(np.array(token_ids, "<u4")).hexdigest(),
            sha256(word_tokenizer.decode(token_ids).encode()).hexdigest(),
        )
        for doc_id, token_ids in zip(docs, encoded_docs)
    ]
    encoded_docs = [
        [*byte_tokenizer.encode(doc["text"]).ids, 0] for doc in docs.values()
    ]
    assert sorted(queries.token_file_round_trip(spark, source).collect()) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, start, token_ids in zip(
            docs, accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]


def test_filters_out_held_out_toxic_and_low_quality_documents(spark, data_root):
    # Toxic terms differ by language, and the smaller samples have too few labeled documents to cover them all.
    source = str(data_root / "sf0.1")
    labels = read_rows_by_id(source, "labels")
    keep_flags = {"toxic": [], "poor": [], "good": []}
    for r in queries.quality_grades(spark, source).filter("held_out").collect():
        if label := labels.get(r.doc_id):
            keep_flags[
                "toxic" if label["toxic"] else "good" if label["quality"] else "poor"
            ].append(r.keep)
    assert (
        np.mean(keep_flags["good"]) > 0.98
        and np.mean(keep_flags["toxic"]) < 0.05
        and np.mean(keep_flags["poor"]) < 0.05
    )


def test_flags_documents_containing_benchmark_items(spark, source):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    benchmark_items = list(
        map(normalize_text, read_rows_by_id(source, "benchmark").values())
    )
    texts = {
        doc_id: normalize_text(doc)
        for doc_id, doc in read_rows_by_id(source, "documents").items()
    }
    expected = {
        doc_id: any(item in text for item in benchmark_items)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(queries.benchmark_leaks(spark, source)["doc_id", "contaminated"].collect())
        == expected
    )


def test_similar_documents_returns_top_ten_per_query(spark, source):
    result_df = queries.similar_documents(spark, source)
    expected = {
        (query_id, rank): 1 for query_id in range(0, 1000, 50) for rank in range(1, 11)
    }
    assert to_multiset(result_df["query_id", "rank"]) == expected
