"""Test the per-worker cache of encoded pieces."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from claimsieve.llm import pieces
from tests.llm.corpora import generate_text


def own_bytes(new: list[str]) -> pa.LargeBinaryArray:
    """Stub tokenizer that encodes each piece as its UTF-8 bytes."""
    return pa.array(new, pa.large_binary())


def test_encoding_a_batch_does_not_copy_entire_cache():
    encoder = pieces.PieceEncoder(own_bytes, True)
    default_pool = pa.default_memory_pool()
    texts = [
        "".join(f" {batch}-{word:0100}" for word in range(5000)) for batch in range(30)
    ]
    for text in texts:
        encoder.encode(pa.array([text]))

    text = f"new{texts[0][:500]}{texts[-1][:500]}"
    tracking_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(tracking_pool)
    try:
        encoded = encoder.encode(pa.array([text])).to_pylist()
    finally:
        pa.set_memory_pool(default_pool)
        # The encoder's arrays must not outlive the memory pool that allocated them.
        del encoder
    assert encoded == [text.encode()]
    assert 0 < tracking_pool.max_memory() < sum(map(len, texts)) / 4


@pytest.mark.parametrize("has_room", [True, False])
def test_encodes_pieces_once_until_cache_is_full_and_stays_correct(
    monkeypatch, has_room
):
    monkeypatch.setattr(pieces, "CHUNK_BYTES", 2000)
    if not has_room:
        monkeypatch.setattr(pieces, "MAX_REMEMBERED_BYTES", 7000)
    rng, cache_misses = random.Random(3), []
    encoder = pieces.PieceEncoder(
        lambda new: cache_misses.extend(new) or own_bytes(new), True
    )
    for _ in range(100):
        texts = [
            rng.choice([None, "", generate_text(rng, 40)])
            for _ in range(rng.randrange(5))
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            (text or "").encode() for text in texts
        ]
    assert (len(cache_misses) == len(set(cache_misses))) == has_room
