"""Read and write a corpus's token ids as compressed, checksummed blocks in ascending ``doc_id`` order.

Each task writes one file for a range of documents. The files are Parquet with one row per block, so Spark's commit
protocol handles task failures on any file system and readers can filter blocks by document without decoding them.
"""

from __future__ import annotations

import json
import re
from codecs import charmap_decode
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from claimsieve.llm.arrays import to_list_array, lengths_to_offsets
from claimsieve.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    map_batches,
    broadcast_model,
    valid_text,
)
from claimsieve.llm.pieces import (
    TOKEN_ID,
    PieceEncoder,
    build_char_to_byte_map,
    pack_ids,
    get_tokenizer_steps,
    supports_piecewise_encoding,
)
from claimsieve.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from claimsieve.llm.texts import Texts
from claimsieve.operators.joins import join_lookup
from claimsieve.operators.ordering import with_running_totals

# ``offset`` is the block's token offset within its shard; ``lengths`` holds the token count of each document.
BLOCK_SCHEMA = (
    "shard int, offset long, n_tokens long, first_doc_id long, last_doc_id long,"
    " doc_ids array<long>, lengths array<long>, block binary"
)

# Matches a word of Latin letters, which the byte-level pre-tokenizer does not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Rows are large and already compressed, so check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    ids_per_block: int = 1 << 21,
) -> None:
    """Tokenize each text with the tokenizers library, append ``end_id``, and write the ids to a new directory ``path``.

    A block ends at the first document boundary at or after ``ids_per_block`` tokens. Null or empty text yields only
    ``end_id``. All rows are written, including duplicates: null ids sort first, and texts with the same id are ordered
    deterministically. Empty input produces a directory with no blocks. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not 0 <= end_id < MAX_VOCABULARY or tokenizer.get_vocab_size() > MAX_VOCABULARY:
        raise ValueError(f"ids must be below {MAX_VOCABULARY}")
    if ids_per_block < 1:
        raise ValueError("ids_per_block must be positive")
    encoder = broadcast_model(docs_df.sparkSession, make_piece_encoder(tokenizer))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        shard, offset = TaskContext.get().partitionId(), 0
        encoded_batches = (
            (batch["doc_id"], encoder.value.encode(batch["text"])) for batch in batches
        )
        for doc_ids, packed in _group_into_blocks(encoded_batches, ids_per_block):
            token_ids = np.insert(
                packed.data.view(TOKEN_ID),
                packed.offsets[1:] // TOKEN_ID.itemsize,
                end_id,
            )
            list_cols = (
                to_list_array([0, len(doc_ids)], values)
                for values in (doc_ids, packed.lengths // TOKEN_ID.itemsize + 1)
            )
            yield [shard], [offset], [len(token_ids)], doc_ids[:1], doc_ids[
                -1:
            ], *list_cols, [encode_block(token_ids)]
            offset += len(token_ids)

    # Sort before tokenizing, since text is smaller than its token ids. The ids then reach the JVM only compressed.
    sorted_df = (
        select_keyed_texts(docs_df)
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    blocks_df = map_batches(
        sorted_df.select("doc_id", valid_text().alias("text")),
        encode_shard,
        BLOCK_SCHEMA,
    )
    blocks_df.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``ids``.

    Blocks are decoded independently. A checksum mismatch in any block fails the job.
    """
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shard_sizes_df = blocks_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    running_totals_df = with_running_totals(
        shard_sizes_df, [], ["shard"], {"reached": col("size")}
    )
    with_offsets_df = join_lookup(
        blocks_df,
        running_totals_df.selectExpr("shard", "reached - size as base"),
        ["shard"],
    )
    with_offsets_df = with_offsets_df.selectExpr(
        "base + offset as start", "doc_ids", "lengths", "block"
    )
    return map_batches(
        with_offsets_df,
        _read_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def make_piece_encoder(tokenizer: Tokenizer) -> PieceEncoder:
    """Return an encoder that calls ``tokenizer`` once per distinct piece of text."""
    spec = json.loads(tokenizer.to_str())
    is_piecewise = supports_piecewise_encoding(spec)
    is_byte_level_only = is_piecewise and [
        step["type"] for step in get_tokenizer_steps(spec)
    ] == ["ByteLevel"]
    added_tokens = [token["content"] for token in spec["added_tokens"]]
    has_added_words = " " in added_tokens or any(
        map(_PLAIN_WORD.fullmatch, added_tokens)
    )
    return PieceEncoder(
        partial(_tokenize, tokenizer, is_byte_level_only and not has_added_words),
        is_piecewise,
    )


def _tokenize(
    tokenizer: Tokenizer, words_are_final: bool, pieces: list[str]
) -> pa.LargeBinaryArray:
    """Return the packed token ids of each piece.

    If ``words_are_final`` is set, plain words go directly to the tokenizer's model, which is much faster.
    """
    char_to_byte = build_char_to_byte_map()
    byte_to_char = "".join(sorted(char_to_byte, key=char_to_byte.get))
    model_tokenize = tokenizer.model.tokenize
    token_ids, offsets = [], [0]
    for piece in pieces:
        if words_are_final and _PLAIN_WORD.fullmatch(piece):
            token_ids += [
                token.id
                for token in model_tokenize(
                    charmap_decode(piece.encode(), "strict", byte_to_char)[0]
                )
            ]
        else:
            token_ids += tokenizer.encode(piece, add_special_tokens=False).ids
        offsets.append(len(token_ids))
    return pack_ids(token_ids, offsets)


def _group_into_blocks(
    encoded_batches: Iterator[tuple[pa.Array, pa.Array]], ids_per_block: int
) -> Iterator[tuple[pa.Array, Texts]]:
    """Regroup batches of document ids and packed token ids into blocks of whole documents."""
    doc_ids = pa.array([], pa.int64())
    packed = pa.array([], pa.large_binary())
    for batch_doc_ids, batch_packed in encoded_batches:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        packed = pa.concat_arrays([packed, batch_packed])
        offsets = lengths_to_offsets(Texts.of(packed).lengths // TOKEN_ID.itemsize + 1)
        start = 0
        while (
            end := int(np.searchsorted(offsets, offsets[start] + ids_per_block))
        ) < len(offsets):
            yield doc_ids[start:end], Texts.of(packed[start:end])
            start = end
        doc_ids, packed = doc_ids[start:], packed[start:]
    if len(doc_ids):
        yield doc_ids, Texts.of(packed)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            token_ids = decode_block(block.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(token_ids):
                raise CorruptBlockError(
                    "a block does not hold as many ids as its documents"
                )
            yield doc_ids.values, start.as_py() + offsets[
                :-1
            ], lengths.values, pack_ids(token_ids, offsets)
