"""Jobs that run each operator over a source's full ``documents`` table and report counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    to_json,
    trim,
    when,
)

from claimsieve.llm import bpe, quality, search, token_files
from claimsieve.llm.decontamination import find_leaks, expand_item_lines
from claimsieve.llm.line_dedup import remove_repeated_lines
from claimsieve.llm.minhash import near_duplicates
from claimsieve.llm.pieces import tokenizer_path
from claimsieve.llm.substring_dedup import remove_repeated_words
from claimsieve.llm.suffix_dedup import remove_repeated_bytes
from claimsieve.session import resolve_output_dir
from claimsieve.sources.inputs import open_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

TOXIC, POOR, GOOD = range(3)

# Documents whose id is a multiple of this value are used as search queries.
QUERY_STRIDE = 50


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``documents`` table from a directory or catalog."""
    return open_table(spark, source, "documents", ["doc_id", "text"])


def read_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """Read the texts to exclude from training: the items in the ``benchmark`` table and their longer lines."""
    return expand_item_lines(
        open_table(spark, source, "benchmark", ["item_id", "text"])
    )


def read_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``labels`` table as grades. Toxic text gets the lowest grade regardless of quality."""
    labels = open_table(spark, source, "labels", ["doc_id", "quality", "toxic"])
    quality_grade = when(col("quality") == 0, POOR).when(col("quality") == 1, GOOD)
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, quality_grade)
    return labels.select("doc_id", grade.alias("grade"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for comparison with other tokenizer builds."""
    round_trip = bpe.encode_and_decode(
        read_documents(spark, source), tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return round_trip.select("doc_id", "n_tokens", *digests)


def token_file_round_trip(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files for all documents, read them back, and return each document's offset and checksum."""
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    token_files.write_token_files(
        read_documents(spark, source),
        path,
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    tokenized = token_files.read_token_files(spark, path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and report per-document counts and digests."""
    deduped = remove_repeated_bytes(read_documents(spark, source), min_bytes=50)
    num_spans = size("removed").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        num_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word runs that occur in an earlier document, and report per-document counts and digests."""
    deduped = remove_repeated_words(read_documents(spark, source), min_words=13)
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove runs of lines that occur earlier, and return each document's remaining text and removed spans."""
    deduped = remove_repeated_lines(read_documents(spark, source))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_removed",
        to_json("removed").alias("removed_runs"),
        "text",
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items, and best match."""
    checked = find_leaks(read_documents(spark, source), read_benchmark(spark, source))
    max_score = array_max(col("leaks.similarity"))
    best_item = get(
        col("leaks.item_id"),
        array_position(col("leaks.similarity"), max_score).cast("int") - 1,
    )
    summary = (
        size("leaks").alias("n_items"),
        best_item.alias("item_id"),
        coalesce(max_score, lit(0.0)).alias("similarity"),
    )
    return checked.select("doc_id", "contaminated", *summary)


def similar_documents(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Query the corpus with the full text of every 50th document, and return the top ``k`` BM25 matches per query."""
    docs = read_documents(spark, source)
    queries = docs.filter(col("doc_id") % QUERY_STRIDE == 0).selectExpr(
        "doc_id as query_id", "text"
    )
    return search.search_top_k(search.build_index(docs), queries, k)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents linked, directly or transitively, by at least 80% Jaccard similarity on word bigrams."""
    grouped = near_duplicates(
        read_documents(spark, source), shingle_words=2, min_percent=80
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def quality_grades(spark: SparkSession, source: str) -> DataFrame:
    """Train on 75% of the labels, grade all documents, and select those likely to be good."""
    docs = read_documents(spark, source)
    graded = quality.grade(
        docs,
        quality.train(docs, read_ratings(spark, source).filter(~_is_held_out())),
        min_grade=GOOD,
    )
    return graded.select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        col("selected").alias("keep"),
        _is_held_out(),
    )
