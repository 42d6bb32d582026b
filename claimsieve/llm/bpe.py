"""Single-pass byte-pair encoding (BPE) and decoding.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that its text encodes
back to the same two tokens. Each prefix of a word therefore has a unique last token: of the tokens ending at that
position, found with an Aho-Corasick automaton, the one compatible with the last token of the preceding prefix.
Backtracking from the end of the word gives the same ids as iterative merging, in time linear in the word length.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from claimsieve.llm.arrays import lengths_to_offsets
from claimsieve.llm.frames import (
    make_arrow_udf,
    broadcast_model,
    valid_text,
    with_struct_fields,
)
from claimsieve.llm.pieces import (
    TOKEN_ID,
    PieceEncoder,
    build_char_to_byte_map,
    pack_ids,
    get_tokenizer_steps,
    supports_piecewise_encoding,
)
from claimsieve.llm.texts import Texts, join_items

MAX_CACHED_PAIRS = 500_000

# Code point offset that marks the last symbol of a word, large enough to avoid collisions with byte symbols.
_WORD_END = 0x200


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``, without a shuffle.

    ``tokenizer_file`` is a driver-local path to a byte-level BPE tokenizer in the ``tokenizers`` JSON format.
    The ids match that library's output with no truncation or padding, and no special tokens beyond those in the
    text. Null or empty text produces no ids. Rows are encoded independently, regardless of ``doc_id``.
    """
    encode_batch = _make_batch_encoder(
        docs.sparkSession, _read_tokenizer_spec(tokenizer_file)
    )
    return with_struct_fields(
        docs, make_arrow_udf(encode_batch, "ids binary, n_tokens long")(valid_text())
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` column, matching ``tokenizers`` with special tokens included.

    If the tokenizer defines no decoder, tokens are joined with spaces. Null ``ids`` are treated as empty, and
    unknown ids are skipped.
    """
    decode_batch = _make_batch_decoder(
        df.sparkSession, _read_tokenizer_spec(tokenizer_file)
    )
    return with_struct_fields(
        df, make_arrow_udf(lambda ids: [decode_batch(ids)], "decoded string")("ids")
    )


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single UDF, using one Python worker per task instead of two."""
    spec = _read_tokenizer_spec(tokenizer_file)
    encode_batch = _make_batch_encoder(docs.sparkSession, spec)
    decode_batch = _make_batch_decoder(docs.sparkSession, spec)

    def round_trip(texts: pa.Array) -> tuple:
        ids, token_counts = encode_batch(texts)
        return ids, token_counts, decode_batch(ids)

    return with_struct_fields(
        docs,
        make_arrow_udf(round_trip, "ids binary, n_tokens long, decoded string")(
            valid_text()
        ),
    )


def _make_batch_encoder(spark: SparkSession, spec: dict) -> Callable[[pa.Array], tuple]:
    encoder = broadcast_model(
        spark,
        PieceEncoder(
            PrefixEncoder(spec).encode_pieces, supports_piecewise_encoding(spec)
        ),
    )

    def encode_batch(texts: pa.Array) -> tuple:
        ids = encoder.value.encode(texts)
        _release_arrow_memory()
        return ids, Texts.of(ids).lengths // TOKEN_ID.itemsize

    return encode_batch


def _make_batch_decoder(
    spark: SparkSession, spec: dict
) -> Callable[[pa.Array], pa.Array]:
    decoder = broadcast_model(spark, Decoder(spec))

    def decode_batch(ids: pa.Array) -> pa.Array:
        texts = decoder.value.decode(ids)
        _release_arrow_memory()
        return texts

    return decode_batch


def _release_arrow_memory() -> None:
    """Release unused Arrow pool memory, which can be many times the batch size and persists in reused workers."""
    pa.default_memory_pool().release_unused()


def _read_tokenizer_spec(tokenizer_file: str) -> dict:
    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = spec["model"]
    unsupported_token_options = ("normalized", "lstrip", "rstrip", "single_word")
    if model["type"] != "BPE" or not any(
        step["type"] == "ByteLevel" for step in get_tokenizer_steps(spec)
    ):
        raise ValueError(f"{tokenizer_file} is no byte-level BPE")
    if any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ):
        raise ValueError(
            "dropout, subword prefixes and ignored merges are not supported"
        )
    if any(
        token[option]
        for token in spec["added_tokens"]
        for option in unsupported_token_options
    ):
        raise ValueError("added tokens must match the text exactly as it is")
    return spec


class PrefixEncoder:
    """Linear-time BPE encoder. Delegates normalization and pre-tokenization to the steps in the tokenizer spec."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._marks_ends = bool(model.get("end_of_word_suffix"))

        self._merge_rank: dict[tuple[int, int], int] = {}
        self._origin: dict[int, tuple[int, int, int]] = {}
        self._verdicts: dict[tuple[int, int], bool] = {}
        symbols_by_id = self._learn_merges(model)
        self._size = {
            token_id: len(symbols) for token_id, symbols in symbols_by_id.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token_id, symbols in symbols_by_id.items():
            self._automaton.add_word(symbols, (token_id, len(symbols)))
        self._automaton.make_automaton()

    def _learn_merges(self, model: dict) -> dict[int, str]:
        """Record each merge's rank and token pair, and return the symbols of every reachable token, keyed by id."""
        vocab, symbols = model["vocab"], {
            symbol: symbol for symbol in build_char_to_byte_map()
        }
        if self._marks_ends:
            symbols |= {
                symbol + model["end_of_word_suffix"]: chr(ord(symbol) + _WORD_END)
                for symbol in symbols
            }
        if not symbols.keys() <= vocab.keys():
            raise ValueError("the vocabulary must hold every single byte")
        symbols_by_id = {vocab[token]: symbol for token, symbol in symbols.items()}
        self._origin.update(dict.fromkeys(symbols_by_id, (-1, -1, -1)))
        for rank, merge in enumerate(model["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right, merged = (vocab[token] for token in (*pair, "".join(pair)))
            if (
                merged in self._origin
                or left not in self._origin
                or right not in self._origin
            ):
                raise ValueError(
                    "each token must come from one merge, later than those of its halves"
                )
            if (
                left in symbols_by_id
                and right in symbols_by_id
                and self.compatible(left, right)
            ):
                symbols_by_id[merged] = symbols_by_id[left] + symbols_by_id[right]
            self._merge_rank[left, right], self._origin[merged] = rank, (
                rank,
                left,
                right,
            )
        return symbols_by_id

    def compatible(self, left: int, right: int) -> bool:
        """Return True if no merge would cross the boundary between two tokens.

        Undoes the tokens' merges in reverse rank order. Each pair this exposes at the boundary must not take
        priority over the merge that was just undone. On equal ranks, the leftmost merge applies first.
        """
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def encode_word(self, word: str) -> list[int]:
        """Return the token ids for a word that is already mapped to the byte-level alphabet."""
        if self._marks_ends:
            word = word[:-1] + chr(ord(word[-1]) + _WORD_END)
        last_token_ids = [-1] * len(word)
        compatibility_cache = self._verdicts
        for end, (token_id, length) in self._automaton.iter(word):
            if last_token_ids[end] >= 0:
                continue
            if length <= end:
                pair = last_token_ids[end - length], token_id
                is_compatible = compatibility_cache.get(pair)
                if is_compatible is None:
                    is_compatible = compatibility_cache[pair] = self.compatible(*pair)
                if not is_compatible:
                    continue
            last_token_ids[end] = token_id
        if len(compatibility_cache) > MAX_CACHED_PAIRS:
            compatibility_cache.clear()

        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_token_ids[end])
            end -= self._size[ids[-1]]
        return ids[::-1]

    def encode_pieces(self, pieces: list[str]) -> pa.LargeBinaryArray:
        """Return the packed token ids for each piece of text."""
        ids, offsets = [], [0]
        for piece in pieces:
            for part in self._added_pattern.split(piece):
                if part in self._added:
                    ids.append(self._added[part])
                    continue
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                for word, _ in self._splitter.pre_tokenize_str(normalized):
                    ids += self.encode_word(word)
            offsets.append(len(ids))
        return pack_ids(ids, offsets)


class Decoder:
    """Decodes token ids to text using a vocabulary lookup table."""

    def __init__(self, spec: dict) -> None:
        self._to_bytes = bool(spec["decoder"])
        if self._to_bytes and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"the decoder {spec['decoder']['type']} is not supported")
        tokens_by_id = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        tokens_by_id |= {
            token["id"]: token["content"] for token in spec["added_tokens"]
        }
        char_to_byte = build_char_to_byte_map() if self._to_bytes else {}
        bytes_by_id = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token_id, token in tokens_by_id.items()
        }
        # The trailing null is a sentinel for all out-of-range ids.
        self._tokens = pa.array(
            [bytes_by_id.get(i) for i in range(max(tokens_by_id) + 2)],
            pa.large_binary(),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        rows = Texts.of(packed_ids)
        tokens = self._tokens.take(
            np.minimum(rows.data.view(TOKEN_ID), len(self._tokens) - 1)
        )
        offsets = rows.offsets // TOKEN_ID.itemsize
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        if not self._to_bytes:
            return join_items(tokens, offsets, b" ")
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in join_items(tokens, offsets, b"").to_pylist()
            ]
        )
