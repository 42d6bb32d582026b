"""Test BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models, pre_tokenizers

from claimsieve.llm import bpe
from claimsieve.llm.pieces import (
    PieceEncoder,
    build_char_to_byte_map,
    tokenizer_path,
    supports_piecewise_encoding,
)
from tests.llm.corpora import (
    TEXT_LIST_STRATEGY,
    create_docs_df,
    generate_overlapping_texts,
    unpack,
    add_edge_case_rows,
)


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return tokenizer_path(request.param)


def test_edge_case_texts_and_random_ids_match_reference_tokenizer(tokenizer_file):
    spec = json.loads(Path(tokenizer_file).read_text())
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert supports_piecewise_encoding(spec)
    encoder = PieceEncoder(bpe.PrefixEncoder(spec).encode_pieces, True)
    decoder = bpe.Decoder(spec)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(TEXT_LIST_STRATEGY)
    def assert_encoding_matches(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            list(map(unpack, encoder.encode(pa.array(texts, pa.string())).to_pylist()))
            == expected
        )

    assert_encoding_matches()
    rows = (
        np.random.default_rng(0)
        .integers([300, 300, 55_000, 300, 55_000], size=(500, 5))
        .astype("<u4")
    )
    decoded = (
        decoder.decode(pa.array([None, *(row.tobytes() for row in rows)]))
        .cast(pa.string())
        .to_pylist()
    )
    assert decoded == [
        "",
        *(tokenizer.decode(row, skip_special_tokens=False) for row in rows.tolist()),
    ]


@pytest.mark.parametrize("seed", range(8))
def test_overlapping_and_unreachable_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*build_char_to_byte_map(), *tokens[2:]])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    spec = json.loads(tokenizer.to_str())
    assert not supports_piecewise_encoding(spec)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(300)]
    encoded = bpe.PrefixEncoder(spec).encode_pieces(words).to_pylist()
    assert list(map(unpack, encoded)) == [tokenizer.encode(word).ids for word in words]


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer_file):
    rows = add_edge_case_rows([*generate_overlapping_texts(0), (5000, "the" * 50_000)])
    docs = create_docs_df(spark, rows).withColumns(
        {"ids": lit("own"), "_result": lit("own")}
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    result = bpe.decode(bpe.encode(docs, tokenizer_file), tokenizer_file)
    encoded_rows = result.union(bpe.encode_and_decode(docs, tokenizer_file)).collect()
    assert len(encoded_rows) == 2 * len(rows)
    for r in encoded_rows:
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert (unpack(r.ids), r.n_tokens, r["_result"]) == (ids, len(ids), "own")
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_input(spark):
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    assert (
        bpe.decode(
            bpe.encode(create_docs_df(spark, []), tokenizer_file), tokenizer_file
        ).collect()
        == []
    )
