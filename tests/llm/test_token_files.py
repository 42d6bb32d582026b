"""Round-trip tests for the range coder and token files."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from claimsieve.llm.pieces import tokenizer_path
from claimsieve.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from claimsieve.llm.token_files import (
    make_piece_encoder,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    TEXT_LIST_STRATEGY,
    create_docs_df,
    generate_overlapping_texts,
    generate_text,
    unpack,
    add_edge_case_rows,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.mark.parametrize("count", [0, 1, 511, 513, 300_000])
@pytest.mark.parametrize("vocabulary", [1, 3, MAX_VOCABULARY])
def test_block_encoding_round_trips(count, vocabulary):
    ids = vocabulary - 1 - np.random.default_rng(count).integers(vocabulary, size=count)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    first, second = rng.integers(16, size=(2, 60_000))
    sources = {
        "order 0": (rng.choice(4, 180_000, p=[0.85, 0.05, 0.05, 0.05]), 0.85),
        "order 1": (np.column_stack([first, first + 16, first + 32]), 4 / 3),
        "order 2": (
            np.column_stack([first, second + 16, first * 16 + second + 32]),
            8 / 3,
        ),
    }
    for name, (ids, entropy) in sources.items():
        block = encode_block(ids.ravel())
        assert np.array_equal(decode_block(block), ids.ravel())
        # An order-0 model would need over four extra bits per token for the order-1 and order-2 sources.
        assert 8 * len(block) / ids.size < entropy + (
            0.4 if name == "order 0" else 1.5
        ), name


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(1000) % 7)
    # Deliberately corrupt the block by flipping one bit at each byte offset.
    flipped_blocks = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in range(len(block))
    ]
    for corrupt_block in (*flipped_blocks, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="below"):
        encode_block(np.array([MAX_VOCABULARY]))


def test_piece_encoder_matches_full_text_encoding(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = make_piece_encoder(tokenizer)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(TEXT_LIST_STRATEGY)
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            list(map(unpack, encoder.encode(pa.array(texts, pa.string())).to_pylist()))
            == expected
        )

    assert_encodings_match()


def test_token_files_contain_all_rows_in_doc_id_order(
    spark, as_on_a_cluster, tmp_path, tokenizer_file
):
    rows = add_edge_case_rows(
        [
            *generate_overlapping_texts(0),
            (5000, generate_text(random.Random(0), 30_000)),
        ]
    )
    path = str(tmp_path / "ids")
    docs_df = create_docs_df(spark, rows).withColumns(
        {"start": lit("own"), "block": lit("own")}
    )
    write_token_files(docs_df, path, tokenizer_file, end_id=50256, ids_per_block=2000)
    result = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter(
        (doc_id, (*tokenizer.encode(text or "").ids, 50256)) for doc_id, text in rows
    )
    assert Counter((r.doc_id, tuple(unpack(r.ids))) for r in result) == expected
    assert [r.doc_id for r in result] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [r.start + r.n_tokens for r in result] == list(
        accumulate(len(r.ids) // 4 for r in result)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, path, tokenizer_file)


def test_handles_empty_input(spark, tmp_path, tokenizer_file):
    write_token_files(create_docs_df(spark, []), str(tmp_path / "ids"), tokenizer_file)
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
