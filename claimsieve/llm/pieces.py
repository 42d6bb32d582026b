"""Cached tokenization that encodes each distinct word once.

Token ids are packed: each text's ids form one binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimsieve.llm.texts import Texts

TOKEN_ID = np.dtype("<u4")

# A worker stops caching new pieces at this size; the frequent ones are already cached by then.
MAX_REMEMBERED_BYTES = 64 * 1024 * 1024
# The cache is stored in chunks. A chunk that reaches this size is never copied again.
CHUNK_BYTES = 1024 * 1024
_CACHE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})

# The split pattern of tokenizers that drop whitespace and use end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Tokenizer steps that split at every `find_piece_offsets` boundary, and steps that never look across a boundary.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_PIECEWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)

# The penultimate UTF-8 bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def pack_ids(ids: Sequence[int], offsets: Sequence[int]) -> pa.LargeBinaryArray:
    """Pack the token ids between each pair of consecutive offsets into one binary value."""
    return Texts(
        np.asarray(ids, TOKEN_ID).view(np.uint8),
        TOKEN_ID.itemsize * np.asarray(offsets),
    ).to_arrow()


def build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Visible bytes keep their code point; the rest start at U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    visible_chars = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    return visible_chars | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped_bytes)
    }


def get_tokenizer_steps(spec: dict) -> list[dict]:
    """List the normalizers and pre-tokenizers of a parsed tokenizer file."""
    stages = [spec[key] for key in ("normalizer", "pre_tokenizer") if spec[key]]
    return [
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]


def supports_piecewise_encoding(spec: dict) -> bool:
    """Return whether a tokenizer is known to encode a text as the concatenation of its pieces' token ids."""

    def matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in pattern.items())
            for pattern in patterns
        )

    steps = get_tokenizer_steps(spec)
    added_tokens = spec["added_tokens"]
    added_texts = Texts.of(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(
            matches_any(step, _SPLITTING_STEPS + _PIECEWISE_STEPS) for step in steps
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(find_piece_offsets(added_texts)) == len(added_tokens) + 1
    )


def find_piece_offsets(texts: Texts) -> np.ndarray:
    """Return the byte offsets of piece boundaries.

    Splits between texts, before a space or newline after non-whitespace, and before a comma or period after a letter.
    """
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_boundary[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (
        before > ord(" ")
    )
    after_multibyte_char = np.flatnonzero(is_boundary[1:-1] & (before >= 0x80)) + 1
    is_boundary[after_multibyte_char] = ~np.isin(
        data[after_multibyte_char - 2], _MULTIBYTE_SPACE_PENULTIMATE_BYTES
    )
    is_boundary[1:-1] |= ((after == ord(",")) | (after == ord("."))) & (
        (before | 0x20) - np.uint8(ord("a")) < 26
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class PieceEncoder:
    """Encodes batches of texts to packed token ids, passing only uncached pieces to ``encode_pieces``."""

    def __init__(
        self, encode_pieces: Callable[[list[str]], pa.LargeBinaryArray], by_piece: bool
    ) -> None:
        self._encode_pieces = encode_pieces
        self._by_piece = by_piece
        self._chunks: list[pa.RecordBatch] = []

    def encode(self, array: pa.Array) -> pa.LargeBinaryArray:
        """Return the packed token ids of each text."""
        texts = Texts.of(array)
        piece_offsets = (
            find_piece_offsets(texts) if self._by_piece else np.unique(texts.offsets)
        )
        pieces = Texts(texts.data, piece_offsets).to_arrow().dictionary_encode()
        ids = Texts.of(self._ids_of(pieces.dictionary).take(pieces.indices))
        return Texts(
            ids.data, ids.offsets[np.searchsorted(piece_offsets, texts.offsets)]
        ).to_arrow()

    def _ids_of(self, distinct_pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        cache = pa.Table.from_batches(self._chunks, _CACHE_SCHEMA)
        piece_indices = pc.index_in(cache["piece"], value_set=distinct_pieces)
        hits = piece_indices.drop_null().to_numpy()
        cached_ids = cache["ids"].filter(piece_indices.is_valid())
        take_indices = np.full(len(distinct_pieces), -1)
        take_indices[hits] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(hits) + np.arange(len(misses))
        new_pieces = distinct_pieces.take(misses)
        new_ids = self._encode_pieces(new_pieces.cast(pa.large_string()).to_pylist())
        if len(misses) and cache.nbytes + new_ids.nbytes < MAX_REMEMBERED_BYTES:
            self._remember(pa.record_batch([new_pieces, new_ids], schema=_CACHE_SCHEMA))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(take_indices)

    def _remember(self, entries: pa.RecordBatch) -> None:
        partial_chunks = (
            [self._chunks.pop()]
            if self._chunks and self._chunks[-1].nbytes < CHUNK_BYTES
            else []
        )
        self._chunks.append(pa.concat_batches([*partial_chunks, entries]))
